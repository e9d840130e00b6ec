"""Wordings by which works name their license, and the texts of common licenses."""

from __future__ import annotations

from importlib import resources

OPENINGS = ("This work is licensed under the", "Licensed under the", "Released under the", "Licensed under")

#: Names of licenses as they follow "licensed under the".
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0", "Apache License, Version 2"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2", "GNU Library General Public License, version 2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 License", "CC0 License", "Creative Commons Zero License",
                "Creative Commons CC0 1.0 Universal License"],
}
for _kind, _short, _versions in (("", "GPL", ("2", "3")), ("Lesser ", "LGPL", ("2.1", "3")), ("Affero ", "AGPL", ("3",))):
    for _v in _versions:
        NAMES[f"{_short}-{_v if '.' in _v else _v + '.0'}"] = [
            *(f"{gnu}{_kind}General Public License, version {v}" for gnu in ("GNU ", "") for v in dict.fromkeys((_v, _v if "." in _v else _v + ".0"))),
            f"GNU {_kind}General Public License v{_v}", f"GNU {_short} v{_v}", f"{_short} v{_v}",
            f"GNU {_short} version {_v}", f"{_short} version {_v}", f"{_short}v{_v}", f"GNU {_short}v{_v}", f"{_short}-{_v}.0"]
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    NAMES[f"CC-{_short}-4.0"] = [f"CC {_short} 4.0", f"Creative Commons {_short} 4.0 License", f"Creative Commons {_long} 4.0 License",
                                 f"Creative Commons {_long} 4.0 International License"]

#: Passages that open the text of a license or the usual header of a file under it.
PASSAGES = {
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files, to deal in the Software without restriction",
    "GPL text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation",
    "LGPL text": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation",
    "AGPL text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation",
    "BSD text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
    "ISC text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
               "was not distributed with this file, You can obtain one at",
}

#: What sets the text of the Affero license apart from that of GPL-3.0, which is otherwise nearly the same.
AFFERO = ("if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
          "through a computer network (if your version supports such interaction) an opportunity to receive the "
          "Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge")


def notices() -> dict[str, list[str]]:
    """All wordings of the notices of each license."""
    found = {name: [f"{opening} {w}" for w in wordings for opening in OPENINGS] for name, wordings in NAMES.items()}
    for name, passage in PASSAGES.items():
        found.setdefault(name, []).append(passage)
    return found


def full_texts() -> dict[str, list[str]]:
    """The terms of each license, without the advice on its use that follows them."""
    files = (resources.files("lexiflow.llm") / "licenses").iterdir()
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files if f.name.endswith(".txt")}
    return {f"{name} text": [text.split("END OF TERMS AND CONDITIONS")[0]] for name, text in sorted(texts.items())} | {
        "AGPL-3.0 text": [AFFERO]}
