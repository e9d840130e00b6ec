"""What changed in the published dictionary from one export to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.quality import field, is_object, parse_once
from lexiflow.operators.skew import lookup_join
from lexiflow.session import global_row_number, materialize


def export_entries(records: DataFrame) -> DataFrame:
    """Entries of each export as (export_id, entry_id, fields), ``fields`` mapping names to JSON text.

    Fields that are null are left out, so they equal absent ones. Of several records with one id the
    smallest ``rec_id`` counts; records without a text id are no entries.
    """
    parsed = parse_once(records).filter((F.col("dataset") == "lexicon") & is_object(F.col("v")))
    entry_id = field(F.col("v"), "id")
    entries = parsed.withColumn("entry_id", F.when(F.schema_of_variant(entry_id) == "STRING",
                                                   F.try_variant_get(entry_id, "$", "string"))) \
        .filter(F.col("entry_id") != "")
    texts = F.transform_values(F.try_variant_get("v", "$", "map<string,variant>"), lambda name, value: F.to_json(value))
    return entries.select("export_id", "entry_id", "rec_id", F.map_filter(
        texts, lambda name, text: text.isNotNull() & (text != "null")).alias("fields")) \
        .groupBy("export_id", "entry_id").agg(F.min_by("fields", "rec_id").alias("fields"))


def release_changes(records: DataFrame) -> DataFrame:
    """Entries added, removed or changed since the export before: (export_id, entry_id, change, fields).

    Each export with entries is compared with the next lower one that has some. ``fields`` names the
    top-level fields that differ in a changed entry; their values compare as JSON.
    """
    entries = materialize(export_entries(records))
    exports = materialize(global_row_number(entries.select("export_id").distinct(), ["export_id"], "_no"))
    numbered = lookup_join(entries, exports, "export_id").select("_no", "entry_id", "fields")
    now = numbered.filter(F.col("_no") > 1).withColumnRenamed("fields", "_new")
    before = numbered.select((F.col("_no") + 1).alias("_no"), "entry_id", F.col("fields").alias("_old"))
    differing = F.map_filter(F.map_zip_with("_new", "_old", lambda name, new, old: ~new.eqNullSafe(old)),
                             lambda name, differs: differs)
    compared = now.join(before, ["_no", "entry_id"], "full").select(
        "_no", "entry_id",
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed").alias("change"),
        F.coalesce(F.array_sort(F.map_keys(differing)), F.array().cast("array<string>")).alias("fields"))
    # what follows the last export has no number here and leaves with the join
    return lookup_join(compared.filter((F.col("change") != "changed") | (F.size("fields") > 0)), exports, "_no") \
        .select("export_id", "entry_id", "change", "fields")
