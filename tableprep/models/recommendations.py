"""Suggest badges that a user does not hold yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.badges.affinity import get_user_badge_pairs
from tableprep.operators.joins import lookup
from tableprep.operators.ordering import top_n_per_group, with_exclusive_running_total
from tableprep.operators.pairs import symmetrize_pairs, pair_weights
from tableprep.plans.report import Report
from tableprep.sources.scratch import Materializer, materialize, temporary_tables

# A larger basket's pairs weigh less in proportion, so a user's say grows in step with holdings.
_FULL_WEIGHT_SIZE = 32
# Weights are whole numbers, so that they add up alike in any order.
_FULL_WEIGHT = 2**15
# A link must stand this many standard errors above chance, and add this much probability.
_ERRORS, _LEAST_GAIN = 2, 0.002
_PRIOR_PAIRS = 20
_EVIDENCE_WEIGHT = 4
# Scores are whole numbers of this unit, so that they add up alike in any order.
_FIXED_POINT_SCALE = 2.0**40


def recommend(
    awards: DataFrame, year: int, k: int = 5, report_to: str | None = None
) -> Report:
    """``k`` unheld names for every user with awards before ``year``, learnt from those awards.

    A name's score is its share of all holdings, plus how much likelier each of the user's own
    names makes it. This item-to-item model covers every name and is a sparse table of links that
    stays on the cluster. Ties go to the more widely held name, and a user gets fewer than ``k``
    names only if fewer exist.

    ``suggestions`` has ``user_id``, ``place`` and ``name``. ``hits`` counts the users who gained
    a suggested name in ``year``, beside those for suggesting the most widely held names.
    """
    with temporary_tables(awards.sparkSession) as keep:
        history = keep(get_user_badge_pairs(awards.filter(F.col("badge_year") < year)))
        counts = keep(history.groupBy("item").agg((-F.count("*")).alias("rarity")))
        names = keep(
            with_exclusive_running_total(counts, ["rarity", "item"], F.lit(1), "number")
        )
        users = keep(history.groupBy("owner").agg(F.count("*").alias("size")))
        held = lookup(history, names.select("item", "number"), ["item"]).drop("item")
        held = keep(lookup(held, users, ["owner"]))

        share = F.round(
            -F.col("rarity") * _FIXED_POINT_SCALE / max(held.count(), 1)
        ).cast("bigint")
        candidates = _generate_candidates(
            held, users, keep(_build_item_associations(held, keep)), k
        )
        scored = lookup(candidates, names, ["number"], "inner")
        scored = keep(
            scored.select("owner", "number", (F.col("score") + share).alias("score"))
        )

        def best(*order) -> DataFrame:
            chosen = top_n_per_group(scored, ["owner"], [*order, F.col("number")], k)
            return lookup(chosen, names, ["number"]).select("owner", "place", "item")

        suggestions = materialize(best(F.desc("score")))
        gained = get_user_badge_pairs(awards.filter(F.col("badge_year") == year))
        gained = keep(gained.join(history, ["owner", "item"], "left_anti"))
        report = (
            Report(hits=_count_hits(suggestions, best(), gained, users))
            .fetch()
            .save(report_to)
        )
    return Report(report, suggestions=suggestions.toDF("user_id", "place", "name"))


def _build_item_associations(held: DataFrame, keep: Materializer) -> DataFrame:
    """Per name ``number``, its ``partners``: each ``other`` name with the ``gain`` in its chance.

    Every pair of every basket counts, with its owner's weight. The gains from one name sum to
    less than 1, so the least gain keeps the table sparse. Large baskets spread that sum over more
    partners, so the least gain is scaled by the mean weight of the name's pairs.
    """
    weight = F.least(
        F.ceil(_FULL_WEIGHT * _FULL_WEIGHT_SIZE / F.col("size")), F.lit(_FULL_WEIGHT)
    )
    held = held.filter("size > 1").withColumn("weight", weight)
    own_pairs = (F.col("weight") * (F.col("size") - 1)).cast("decimal(28, 0)")
    margins = held.groupBy("number").agg(
        F.count("*").alias("holders"),
        F.sum(own_pairs).alias("total"),
        F.sum(own_pairs * F.col("weight")).alias("weighted"),
    )
    margins = keep(margins)
    (all_pairs,) = margins.agg(F.sum("total").cast("double") / _FULL_WEIGHT).first()
    # With m holders a pair stands at most sqrt(m) standard errors above zero, whatever they weigh.
    margins = margins.filter(F.col("holders") > _ERRORS**2).select(
        "number",
        (F.col("total").cast("double") / _FULL_WEIGHT).alias("from_pairs"),
        (F.col("weighted").cast("double") / F.col("total") / _FULL_WEIGHT).alias(
            "mean_weight"
        ),
    )
    linkable = lookup(held, margins.select("number"), ["number"], "left_semi")
    # Most pairs do not even stand clear of zero, and are dropped before they are written.
    assured = (F.col("weight") - _ERRORS * F.sqrt("squares")) / _FULL_WEIGHT
    pairs = symmetrize_pairs(keep(pair_weights(linkable, keep).filter(assured > 0)))

    pairs = lookup(pairs, margins, ["number"])
    pairs = lookup(
        pairs, margins.drop("mean_weight").toDF("other", "to_pairs"), ["other"]
    )
    by_chance = F.col("from_pairs") / (all_pairs or 1.0) * F.col("to_pairs")
    gain = (assured - by_chance) / (F.col("from_pairs") + _PRIOR_PAIRS)
    linked = pairs.filter(gain >= _LEAST_GAIN * F.col("mean_weight"))
    partners = F.collect_list(F.struct("other", gain.alias("gain")))
    return linked.groupBy("number").agg(partners.alias("partners"))


def _generate_candidates(
    held: DataFrame, users: DataFrame, links: DataFrame, k: int
) -> DataFrame:
    """Each user's unheld names that can reach the top ``k``, with the ``score`` from their links.

    Names are numbered by their holders. Without a link a name has only its share, so it is enough
    to add the first numbers, ``k`` more of them than the user holds.
    """
    evidence = F.round(
        _EVIDENCE_WEIGHT * _FIXED_POINT_SCALE * F.col("gain") / F.sqrt("size")
    ).cast("bigint")
    linked = lookup(held, links, ["number"], "inner").select(
        "owner", "size", F.inline("partners")
    )
    linked = linked.select("owner", "other", evidence, F.lit(False))
    first_numbers = F.explode(F.sequence(F.lit(0), F.col("size") + k - 1))
    commonest = users.select("owner", first_numbers, F.lit(0), F.lit(False))
    own = held.select("owner", "number", F.lit(0), F.lit(True))
    rows = linked.union(commonest).union(own).toDF("owner", "number", "score", "held")
    totals = rows.groupBy("owner", "number").agg(
        F.sum("score").alias("score"), F.bool_or("held").alias("held")
    )
    return totals.filter("NOT held").drop("held")


def _count_hits(
    model: DataFrame, baseline: DataFrame, gained: DataFrame, users: DataFrame
) -> DataFrame:
    groups = {
        "test_users": gained.join(users, "owner", "left_semi"),
        "hits": model.join(gained, ["owner", "item"], "left_semi"),
        "baseline_hits": baseline.join(gained, ["owner", "item"], "left_semi"),
    }
    first, second, third = (
        rows.select("owner", F.lit(name).alias("group"))
        for name, rows in groups.items()
    )
    members = first.union(second).union(third).distinct()
    return members.agg(
        *[F.count_if(F.col("group") == name).alias(name) for name in groups]
    )
