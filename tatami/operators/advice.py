"""Advice drawn from the log and the facts: name fixes, orders of learning, moves to drill next, members about to stop."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tatami.session import checkpoint_dir

HORIZON_DAYS = 60
PRIOR_ROWS = 20     # how many rows of its own outweigh the overall share of members who stop


def shortened(name: str) -> Column:
    """``name`` in lower case, and all that is left of it without one of its characters."""
    lower = F.lower(name)
    cut = F.transform(F.sequence(F.lit(1), F.length(name)), lambda k: F.concat(F.substring(lower, F.lit(1), k - 1), F.substring(lower, k + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(lower), cut))


def suggest_name_fixes(unresolved: DataFrame, catalog_names: DataFrame) -> DataFrame:
    """The catalog names nearest to each (kind, name, rows) of ``unresolved``, ties included.

    ``catalog_names`` holds (kind, name). Distance is the Levenshtein distance
    in lower case. Null names and names of spaces only get no suggestion.

    Names at a distance of one or less are equal once each lacks one character
    or none, so an equi-join on such forms finds them. Only names without any
    are compared with their kind's whole catalog, which has a fixed size and
    travels as one array, so no pair of names becomes a row.
    """
    checkpoint_dir(unresolved.sparkSession)
    names, typed = catalog_names.distinct(), unresolved.where(F.col("name").rlike("[^ ]"))
    distance = F.levenshtein(F.lower("suggestion"), F.lower("name"))
    forms = names.select("kind", F.col("name").alias("suggestion"), F.explode(shortened("name")).alias("_form"))
    close = typed.select("*", F.explode(shortened("name")).alias("_form")).join(forms, ["kind", "_form"]).drop("_form").distinct()
    close = close.withColumn("distance", distance).where("distance <= 1").checkpoint()
    nearest = close.groupBy("kind", "name").agg(F.min("distance").alias("distance"))
    found = close.join(nearest, ["kind", "name", "distance"])

    known = names.groupBy("kind").agg(F.collect_list("name").alias("_names"))
    far = typed.join(nearest, ["kind", "name"], "left_anti").join(known, "kind")
    nearer = lambda best, n: (F.when(best["distance"] < F.levenshtein(F.lower(n), F.lower("name")), best)
                              .when(best["distance"] == F.levenshtein(F.lower(n), F.lower("name")),
                                    F.struct(best["distance"].alias("distance"), F.concat(best["names"], F.array(n)).alias("names")))
                              .otherwise(F.struct(F.levenshtein(F.lower(n), F.lower("name")).alias("distance"), F.array(n).alias("names"))))
    start = F.struct(F.lit(2**31 - 1).alias("distance"), F.array().cast("array<string>").alias("names"))
    far = far.withColumn("_best", F.aggregate("_names", start, nearer)).select(
        "kind", "name", F.explode("_best.names").alias("suggestion"), F.col("_best.distance").alias("distance"), "rows")
    return found.select(far.columns).unionByName(far)


def learning_order(moves_practiced: DataFrame, move_catalog: DataFrame, min_share: float = 0.1, min_members: int = 5) -> DataFrame:
    """Sequences of moves that many members learned in that order: (moves, members, share).

    A member learns a move on the first date they practice it; ids with one
    name are one move. A member follows a sequence if they learned each of its
    moves on a later date than the one before. Sequences have two moves or
    more and are followed by ``min_members`` members and the share
    ``min_share`` of all who learned a move.
    """
    names = move_catalog.select(F.col("id").alias("move_id"), F.col("name").alias("move"))
    learned = moves_practiced.join(names, "move_id").groupBy("member_id", "move").agg(F.min("date").alias("date"))
    days = learned.groupBy("member_id", "date").agg(F.collect_list("move").alias("moves"))
    order = F.sort_array(F.collect_list(F.struct("date", "moves")))
    checkpoint_dir(moves_practiced.sparkSession)
    sequences = days.groupBy("member_id").agg(order.alias("days")).select(F.col("days.moves").alias("sequence")).checkpoint()
    everyone = sequences.count()
    fewest = max(min_members, min_share * everyone, 1)
    finder = PrefixSpan(minSupport=min((fewest - 0.5) / max(everyone, 1), 1.0), maxPatternLength=1000)
    found = finder.findFrequentSequentialPatterns(sequences).where((F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1))
    share = F.col("freq") / everyone
    return (found.where((F.col("freq") >= min_members) & (share >= min_share))
            .select(F.flatten("sequence").alias("moves"), F.col("freq").alias("members"), share.alias("share")))


def recommend_moves(moves_practiced: DataFrame, move_catalog: DataFrame, n: int = 10) -> DataFrame:
    """Each member's ``n`` best moves among those they never practiced.

    Two moves are alike by the cosine of their sets of members; a move scores
    the sum of its likeness to every move the member knows. A member's moves
    and the likeness table are bounded by the move catalog.
    """
    names = move_catalog.select(F.col("id").alias("move_id"), F.col("name").alias("move"))
    used = moves_practiced.select("member_id", "move_id").distinct()
    known = used.join(names, "move_id").groupBy("member_id").agg(F.collect_set("move").alias("_moves"))
    pairs = (known.select(F.explode("_moves").alias("known"), "_moves").select("known", F.explode("_moves").alias("move"))
             .groupBy("known", "move").agg(F.count(F.lit(1)).alias("_both")))
    members = pairs.where("known = move").select("move", F.col("_both").alias("_members"))
    alike = (pairs.join(members, "move").withColumnRenamed("_members", "_new")
             .join(members.select(F.col("move").alias("known"), F.col("_members").alias("_old")), "known")
             .select("known", "move", (F.col("_both") / F.sqrt(F.col("_new") * F.col("_old"))).alias("_alike")))
    scored = (known.select("member_id", F.explode("_moves").alias("known")).join(alike, "known")
              .groupBy("member_id", "move")
              .agg(F.round(F.sum("_alike"), 6).alias("score"), F.bool_or(F.col("known") == F.col("move")).alias("_known"))
              .where("not _known and score > 0"))
    rank = F.row_number().over(Window.partitionBy("member_id").orderBy(F.desc("score"), "move"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= n).select("member_id", "rank", "move", "score")


def dropout_risk(attendance: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """For each member active in the 60 days up to ``as_of``: the risk of no class in the next 60.

    History up to ``as_of`` is cut into periods of 60 days. Whoever trained in
    one and not in the next had stopped; the share of them among members with
    as many days attended and as long a gap since the last one is the risk,
    drawn towards the overall share where few such members are known. Later
    dates are never read. ``as_of`` defaults to 60 days before the latest date.
    """
    if as_of is None:
        as_of = attendance.agg(F.date_sub(F.max("date"), HORIZON_DAYS)).first()[0]
    ago = F.datediff(F.lit(as_of).cast("date"), "date")
    days = attendance.where(ago >= 0).select("member_id", "date", ago.alias("_ago")).distinct()
    active = (days.groupBy("member_id", F.floor(F.col("_ago") / HORIZON_DAYS).alias("_period"))
              .agg(F.max("date").alias("last_date"), F.min("_ago").alias("_gap"), F.count(F.lit(1)).alias("_days"))
              .withColumns({"_gap": F.floor((F.col("_gap") - F.col("_period") * HORIZON_DAYS) / 7),
                            "_days": F.floor(F.log2("_days") * 2)}))
    following = F.lag("_period").over(Window.partitionBy("member_id").orderBy("_period"))
    past = (active.withColumn("_stopped", (F.coalesce(following, F.lit(-1)) != F.col("_period") - 1).cast("int"))
            .where("_period > 0"))
    alike = past.groupBy("_gap", "_days").agg(F.sum("_stopped").alias("_stops"), F.count(F.lit(1)).alias("_rows"))
    overall = alike.agg(F.coalesce(F.sum("_stops") / F.sum("_rows"), F.lit(0.5)).alias("_share"))
    rows, stops = F.coalesce("_rows", F.lit(0)), F.coalesce("_stops", F.lit(0))
    return (active.where("_period = 0").join(alike, ["_gap", "_days"], "left").join(F.broadcast(overall))
            .select("member_id", "last_date", ((stops + PRIOR_ROWS * F.col("_share")) / (rows + PRIOR_ROWS)).alias("risk")))
