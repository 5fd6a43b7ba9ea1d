"""Place-based reports: top blocks and types, rollups, grids, nearest beat, reference lookups.

Reference tables (beats, community areas, offense codes) have a fixed size
of a few hundred rows, which is the bound that makes broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.ranking import top_n_per_group


def top_n_values(current: DataFrame, group: str, value: str, n: int) -> DataFrame:
    """The ``n`` most frequent values per group (ties by value text), with their counts and ranks 1..n."""
    rows = current.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("incident_count"))
    ranked = top_n_per_group(counts, [group], [F.col("incident_count").desc(), F.col(value).asc()], n, "rank")
    return ranked.select(group, "rank", value, "incident_count")


def counts_rollup(current: DataFrame, outer: str = "district", inner: str = "beat") -> DataFrame:
    """Counts per (outer, inner), per outer and in total, labelled by ``level``, in one aggregation."""
    rows = current.filter(F.col(outer).isNotNull() & F.col(inner).isNotNull())
    rolled = rows.rollup(outer, inner).agg(F.count(F.lit(1)).alias("incident_count"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, F.lit(inner)).when(F.col("_g") == 1, F.lit(outer)).otherwise(F.lit("all"))
    return rolled.select(level.alias("level"), outer, inner, "incident_count")


def grid_cells(current: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Incident and arrest counts per latitude-longitude grid cell of ``cell_deg`` degrees."""
    scale = 1.0 / cell_deg
    rows = current.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.groupBy(
        F.floor(F.col("latitude") * F.lit(scale)).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * F.lit(scale)).cast("int").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("incident_count"), F.count_if(F.coalesce(F.col("arrest"), F.lit(False))).cast("bigint").alias("arrests"))


def nearest_beat(current: DataFrame, beats: DataFrame, cell_deg: float = 0.02) -> DataFrame:
    """Each positioned incident's nearest beat centre (ties to the lower beat) and its distance in degrees.

    The map is cut into square cells of ``cell_deg`` degrees, and a small
    table lists the centres in and around each cell.  An incident is joined
    to its cell and compares only those.  All other centres are more than
    ``cell_deg`` away, so a centre within that distance is the exact answer;
    only incidents far from every centre go through all of them.
    """
    centre = F.struct("beat", "center_latitude", "center_longitude")
    cell = lambda c: F.floor(F.col(c) / cell_deg)
    shifts = F.explode(F.array(*[F.struct(F.lit(i), F.lit(j)) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    placed = beats.select(cell("center_latitude").alias("i"), cell("center_longitude").alias("j"), centre.alias("c"), shifts.alias("shift"))
    cells = placed.groupBy((F.col("i") + F.col("shift.col1")).alias("_i"), (F.col("j") + F.col("shift.col2")).alias("_j")).agg(F.collect_list("c").alias("_centres"))

    def nearest(centres: Column) -> Column:
        away = lambda c: F.sqrt(F.pow(F.col("latitude") - c["center_latitude"], 2) + F.pow(F.col("longitude") - c["center_longitude"], 2))
        return F.array_min(F.transform(centres, lambda c: F.struct(away(c).alias("d"), c["beat"].alias("b"))))

    rows = current.where("latitude is not null and longitude is not null").withColumns({"_i": cell("latitude"), "_j": cell("longitude")})
    near = rows.join(F.broadcast(cells), ["_i", "_j"], "left").withColumn("_near", nearest(F.col("_centres")))
    # A margin far below any real distance keeps the cut exact under floating-point rounding.
    near = near.withColumn("_far", F.coalesce(F.col("_near.d") > F.lit(cell_deg - 1e-9), F.lit(True)))
    everything = beats.agg(F.collect_list(centre).alias("_all"), (F.count("*") > 0).alias("_far"))  # one row, for far positions
    best = F.when(F.col("_far"), nearest(F.col("_all"))).otherwise(F.col("_near"))
    found = near.join(F.broadcast(everything), "_far", "left").select("id", "beat", best.alias("_best"))
    return found.select("id", "beat", F.col("_best.b").alias("nearest_beat"), F.col("_best.d").alias("distance_deg"))


def city_box(beats: DataFrame, margin_deg: float = 0.05) -> Column:
    """A scalar-subquery struct: the smallest box holding all beat centres, widened by ``margin_deg``."""
    return beats.select(
        F.struct(
            (F.min("center_latitude") - margin_deg).alias("lat_lo"),
            (F.max("center_latitude") + margin_deg).alias("lat_hi"),
            (F.min("center_longitude") - margin_deg).alias("lon_lo"),
            (F.max("center_longitude") + margin_deg).alias("lon_hi"),
        ).alias("box")
    ).scalar()


def inside_box(box: Column) -> Column:
    """Whether the row's position lies inside ``box`` (see ``city_box``)."""
    return F.col("latitude").between(box["lat_lo"], box["lat_hi"]) & F.col("longitude").between(box["lon_lo"], box["lon_hi"])


def enrich(current: DataFrame, beats: DataFrame, areas: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach the beat's district, the area name and the offense index code; no row is dropped or repeated."""
    b = F.broadcast(beats.select("beat", F.col("district").alias("beat_district")))
    a = F.broadcast(areas.select("community_area", F.col("name").alias("area_name")))
    o = F.broadcast(codes.select("iucr", "index_code"))
    return (
        current.join(b, "beat", "left")
        .join(a, "community_area", "left")
        .join(o, "iucr", "left")
        .select("id", "beat", "district", "beat_district", "community_area", "area_name", "iucr", "index_code")
    )
