"""Places of another source matched by name to the territories they are."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POLISH_CAPITALS, PLAIN_CAPITALS = "ĄĆĘŁŃÓŚŹŻ", "ACELNOSZZ"


def plain_capitals(name) -> Column:
    """A name in capitals, with plain letters for Polish ones."""
    return F.translate(F.upper(name), POLISH_CAPITALS, PLAIN_CAPITALS)


def shortened(name: Column) -> Column:
    """The name, and the name without any one of its letters.

    Two names at most one edit apart (a letter more, less or different) share one of these.
    """
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))),
                      lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), cut))


def municipalities(territories: DataFrame) -> DataFrame:
    """Municipalities with their region's code and the name of the unit around them, null if unknown."""
    around = territories.select(F.col("territory").alias("parent"), F.col("name").alias("area"))
    return territories.where("level = 'municipality'").join(around, "parent", "left").select(
        "territory", F.substring("territory", 1, 4).alias("region"), "area", F.col("name").alias("place"))


def similar_names(entries: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs of rows with equal ``_where`` and ``_copy`` whose names are at most one edit apart.

    Only names that share a shortened form are compared. Columns: _where, _copy, _entry and
    _place (the names), _edits.
    """
    def forms(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("_where", "_copy", F.col("_name").alias(name), F.explode(shortened(F.col("_name"))).alias("_form"))

    pairs = forms(entries, "_entry").join(forms(places, "_place"), ["_where", "_copy", "_form"]).drop("_form").distinct()
    return pairs.withColumn("_edits", F.levenshtein("_entry", "_place")).where("_edits <= 1")


def match_places(entries: DataFrame, places: DataFrame, entry_id: str) -> DataFrame:
    """Adds to each entry the territory it names, or null; no territory is given twice.

    ``entries`` have a unique ``entry_id``, region, area and place, ``places`` the same with
    territory. Letter case and Polish letters don't count, regions and areas must agree
    otherwise (null equals null), and names may be one edit apart. Each round pairs the names
    that are each other's best: the fewest edits first, then the fewest other names as near.
    What is left goes on to the next round, until nothing more fits. Equal names are
    numbered by their id and paired number by number, so many copies don't make many pairs.
    A place without a name is never matched.
    """
    def named(rows: DataFrame, key: str) -> DataFrame:
        where = F.struct("region", F.coalesce(plain_capitals("area"), F.lit("")).alias("area"))
        return rows.where("place is not null").select(F.col(key).alias("_id"), where.alias("_where"),
                                                      plain_capitals("place").alias("_name")).checkpoint()

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_copy", F.row_number().over(Window.partitionBy("_where", "_name").orderBy("_id")))

    side = {"_entry": named(entries, entry_id), "_place": named(places, "territory")}
    rounds = []
    while True:
        left, right = numbered(side["_entry"]), numbered(side["_place"])
        pairs = similar_names(left, right)
        for name in side:
            as_near = Window.partitionBy("_where", "_copy", name, "_edits")
            pairs = pairs.withColumn(f"_rivals{name}", F.count("*").over(as_near))
        pairs = pairs.withColumn("_rank", F.struct(
            "_edits", F.col("_rivals_entry") + F.col("_rivals_place"), "_entry", "_place"))
        for name in side:
            pairs = pairs.withColumn(f"_best{name}", F.min("_rank").over(Window.partitionBy("_where", "_copy", name)))
        chosen = pairs.where("_rank = _best_entry and _rank = _best_place")
        found = (chosen.join(left.withColumnsRenamed({"_name": "_entry", "_id": "_entry_id"}), ["_where", "_copy", "_entry"])
                 .join(right.withColumnsRenamed({"_name": "_place", "_id": "_territory"}), ["_where", "_copy", "_place"])
                 .select("_entry_id", "_territory").checkpoint())
        if found.isEmpty():
            break
        rounds.append(found)
        side = {"_entry": side["_entry"].join(found, F.col("_id") == F.col("_entry_id"), "left_anti").checkpoint(),
                "_place": side["_place"].join(found, F.col("_id") == F.col("_territory"), "left_anti").checkpoint()}
    matched = found
    for part in rounds:
        matched = matched.union(part)
    return entries.join(matched, F.col(entry_id) == F.col("_entry_id"), "left").select(
        *[entries[c] for c in entries.columns], F.col("_territory").alias("territory"))
