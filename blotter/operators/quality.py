"""Data-quality checks: rule violations, code mismatches, spelling variants, null profiles, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import canonical_text, parse_incident_time
from blotter.operators.places import city_box, inside_box
from blotter.schema import INCIDENT_COLUMNS

RULES = ("missing_field", "bad_date", "year_mismatch", "unknown_iucr", "district_mismatch", "outside_city")


def rule_flags(incidents: DataFrame, codes: DataFrame, beats: DataFrame) -> DataFrame:
    """Every incident row with an array ``rules`` of the rules it breaks (empty when it breaks none).

    missing_field: a null in any of the 22 fields.  bad_date: date text that
    is not a real time.  year_mismatch: readable date whose year differs from
    the stored year.  unknown_iucr: offense code not in the code list.
    district_mismatch: known beat whose district differs from the stored one.
    outside_city: a position outside the box of all beat centres widened by
    0.05 degrees.  The code list and beats are fixed-size and broadcast.
    """
    ts = parse_incident_time("date")
    known = F.broadcast(codes.select("iucr", F.lit(True).alias("_known_code")))
    beat_district = F.broadcast(beats.select("beat", F.col("district").alias("_beat_district")))
    box = city_box(beats)
    joined = incidents.join(known, "iucr", "left").join(beat_district, "beat", "left")
    checks = {
        "missing_field": F.greatest(*[F.col(c).isNull() for c in INCIDENT_COLUMNS]),
        "bad_date": F.col("date").isNotNull() & ts.isNull(),
        "year_mismatch": ts.isNotNull() & (F.year(ts) != F.col("year")),
        "unknown_iucr": F.col("iucr").isNotNull() & F.col("_known_code").isNull(),
        "district_mismatch": F.col("_beat_district").isNotNull() & F.col("district").isNotNull()
        & (F.col("district") != F.col("_beat_district")),
        "outside_city": F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~inside_box(box),
    }
    rules = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]))
    return joined.select(*INCIDENT_COLUMNS, rules.alias("rules"))


def rule_violations(flagged: DataFrame) -> DataFrame:
    """Distinct ``(id, rule)`` pairs from ``rule_flags`` output."""
    return flagged.select("id", F.explode("rules").alias("rule")).distinct()


def offense_code_mismatch(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows whose offense code is unknown, or whose trimmed, upper-cased type differs from the code's type."""
    code_types = F.broadcast(codes.select("iucr", F.col("primary_type").alias("_code_type")))
    rows = incidents.filter(F.col("iucr").isNotNull()).join(code_types, "iucr", "left")
    clean = F.upper(F.trim(F.col("primary_type")))
    reason = (
        F.when(F.col("_code_type").isNull(), F.lit("unknown_code"))
        .when(clean.isNull() | (clean != F.col("_code_type")), F.lit("type_mismatch"))
    )
    return rows.select("id", "iucr", "primary_type", reason.alias("reason")).filter(F.col("reason").isNotNull())


def spelling_variants(incidents: DataFrame, column: str = "primary_type") -> DataFrame:
    """Raw spellings that share a canonical form (trimmed, white space collapsed, upper case) with another."""
    counts = incidents.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct raw spelling reaches the window.
    with_canon = counts.select(canonical_text(column).alias("canonical"), F.col(column).alias("variant"), "rows")
    w = Window.partitionBy("canonical")
    return with_canon.withColumn("_n", F.count(F.lit(1)).over(w)).filter(F.col("_n") > 1).drop("_n")


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: row count, null count and exact distinct non-null count.

    Columns are unpivoted to ``(column_name, value)`` and de-duplicated with a
    partial aggregation, so every column's distinct values are counted in one
    pass without one distinct aggregate per column.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c) + F.lit(0.0) if kind == "double" else F.col(c)).cast("string").alias("value")) for c, kind in df.dtypes])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    return prof.select("column_name", "row_count", "null_count", "distinct_count")


def case_number_conflicts(incidents: DataFrame) -> DataFrame:
    """Case numbers used by at least two distinct ids, with the sorted distinct ids."""
    pairs = incidents.filter(F.col("case_number").isNotNull()).select("case_number", "id").distinct()
    return (
        pairs.groupBy("case_number")
        .agg(F.count(F.lit(1)).alias("id_count"), F.array_sort(F.collect_list("id")).alias("ids"))
        .filter(F.col("id_count") >= 2)
    )


def arrest_flag_changes(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Ids with both a true and a false arrest value across table rows and feed records."""
    table = incidents.select("id", "arrest")
    records = feed.select(F.col("unique_key").try_cast("bigint").alias("id"), "arrest").filter(F.col("id").isNotNull())
    per_id = table.unionByName(records).groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("arrest")).cast("bigint").alias("true_versions"),
        F.count_if(~F.col("arrest")).cast("bigint").alias("_false"),
    )
    return per_id.filter((F.col("true_versions") > 0) & (F.col("_false") > 0)).drop("_false")


def repeat_block_days(current: DataFrame, min_count: int = 3) -> DataFrame:
    """(block, day) pairs with at least ``min_count`` incidents, with the sorted distinct ids.

    ``current`` has one row per id, so the ids of a pair are as many as its incidents.
    """
    rows = current.dropna(subset=["block", "occurred_at"])
    days = rows.groupBy("block", F.to_date("occurred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("incident_count"), F.array_sort(F.collect_set("id")).alias("ids")
    )
    return days.where(F.col("incident_count") >= min_count)


def standard_types(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """The code list's spelling of each primary type in ``incidents``: columns primary_type, standard_type.

    Spellings that differ from the list's in case or white space only take that.  Others, such as
    abbreviations, take the type to which most rows of the same form belong by their offense code
    (the first in order if tied), or else stay in canonical form.
    """
    listed = codes.where("primary_type is not null").groupBy(canonical_text("primary_type").alias("form")).agg(F.min("primary_type").alias("listed"))
    spelled = incidents.where("primary_type is not null").groupBy("primary_type", "iucr").agg(F.count(F.lit(1)).alias("n"))
    spelled = spelled.withColumn("form", canonical_text("primary_type"))
    by_code = spelled.join(F.broadcast(codes.select("iucr", F.col("primary_type").alias("coded"))), "iucr").groupBy("form", "coded").agg(F.sum("n").alias("n"))
    usual = by_code.groupBy("form").agg(F.min(F.struct(-F.col("n"), "coded")).alias("best")).select("form", F.col("best.coded").alias("usual"))
    forms = spelled.select("primary_type", "form").distinct().join(F.broadcast(listed), "form", "left").join(usual, "form", "left")
    return forms.select("primary_type", F.coalesce("listed", "usual", "form").alias("standard_type"))
