"""Mixing sources by a curriculum: weights that change while training goes on.

A schedule is a source's weights at evenly spaced moments from the start of training to its end,
joined by straight lines. Its integral decides how much of the source the mix takes. Its integral
up to a moment is the demand for the source until then. Each source's documents wait in a shuffled
queue, and a document's position is the moment at which the demand reaches it. Sorting by position
then interleaves the sources as scheduled, with no sequential sampler.

All work is done by built-in functions, for sources of any number and any size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.llm.documents import nest_columns, unnest_columns
from tierwright.llm.shuffles import SlicedGroups, broadcast_if_small, materialize
from tierwright.operators.ordering import distributed_window


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Deal the schedules in `cycle` to the sources in turn: by code point, with null last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    turns = distributed_window(sources, ["unnamed", "source"], {"turn": F.lit(1)})
    choices = F.lit([[float(weight) for weight in schedule] for schedule in cycle])
    weights = F.get(choices, ((F.col("turn") - 1) % len(cycle)).cast("int"))
    return turns.select("source", weights.alias("weights"))


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 1.0,
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """The training mix: a row for each use of a document, sorted by `position`, from 0 to 1.

    `docs` needs `source`, a `size` in tokens, and the `identity` columns, whose hash with `seed`
    orders the queues. `schedules` has one row per `source`, with `weights` from 0 to 10^11.

    The sources share `budget` times the sum of all sizes. None gives more than `max_repeats` times
    its own size; what it cannot give, the others share by weight. Documents are taken whole, so a
    source misses its target by at most half a document, and none is repeated before all are used.

    Also adds the source's `source_size` and `target`, the document's number of `uses`, and which
    of them this is, as `epoch` from 0. With `keep_unused`, a document that is not taken has one row
    at the end, with a null position.

    A null source is a source like any other, and a null size is 0. A source with no schedule or no
    size gives nothing. Repeated rows queue one after the other.
    """
    tokens = F.coalesce("size", F.lit(0)).cast("long")
    rows = nest_columns(
        docs, source=_source_key(), size=tokens, draw=F.xxhash64(F.lit(seed), *identity)
    )
    size = F.col("size")
    queues = SlicedGroups(rows, "source", [F.col("draw"), size], size)
    sources = materialize(
        queues.totals("source_size").join(
            _integrate_schedules(schedules), "source", "left"
        )
    )
    sources = sources.withColumn(
        "target", _allocate_budget(sources, budget, max_repeats)
    )
    queued = queues.with_total_before("before").join(
        broadcast_if_small(sources), "source"
    )

    def reached_at(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("before") + size / 2

    epochs = F.lit(list(range(math.ceil(max_repeats))))
    taken = F.filter(epochs, lambda epoch: reached_at(epoch) < F.col("target"))
    explode = F.explode_outer if keep_unused else F.explode
    uses = queued.withColumn("uses", F.size(taken)).withColumn("epoch", explode(taken))
    progress = F.try_divide(reached_at(F.col("epoch")), F.col("target"))
    placed = uses.withColumn("demand", progress * F.col("area")).withColumn(
        "position", _invert_schedule_integral()
    )
    in_order = placed.orderBy(F.asc_nulls_last("position"), "draw")
    return unnest_columns(
        in_order, ["source_size", "target", "uses", "epoch", "position"]
    )


def _source_key() -> Column:
    """A key of fixed width, under which a null source matches itself."""
    return F.coalesce(F.unhex(F.md5(F.col("source").cast("string"))), F.lit(b""))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add each schedule's integral: `areas` up to each of its moments, and `area` in all."""
    given = F.col("weights").cast("array<double>")
    weights = F.when(F.size(given) == 1, F.concat(given, given)).otherwise(given)
    ends = F.col("weights")
    steps = F.size(ends) - 1
    areas = F.aggregate(
        F.sequence(F.lit(1), steps),
        F.array(F.lit(0.0)),
        lambda so_far, step: F.array_append(
            so_far, so_far[step - 1] + (ends[step - 1] + ends[step]) / 2 / steps
        ),
    )
    return (
        schedules.filter(F.size(given) > 0)
        .groupBy(_source_key().alias("source"))
        .agg(F.max(weights).alias("weights"))
        .withColumn("areas", areas)
        .withColumn("area", F.element_at("areas", -1))
    )


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: float) -> Column:
    """Each source's area times a common rate, but no more than the source can give.

    Sources run dry in the order of their supply per area. Supposing that exactly those before a
    given one do, the others get some rate, and the true rate is the highest of these. All sums are
    exact, so that their order cannot change a target.
    """
    size, area = F.col("source_size"), F.col("area")
    supply = size * float(max_repeats)
    exact_area = area.cast("decimal(26,14)")
    total_size, total_area = sources.agg(F.sum(size), F.sum(exact_area)).first()
    wanted = sources.filter(exact_area > 0).withColumn("lasts", supply / area)
    running = distributed_window(
        wanted, ["lasts", "source"], {"dry": size, "served": exact_area}
    )
    left = float(budget) * (total_size or 0) - (F.col("dry") - size) * float(
        max_repeats
    )
    sharing = (F.lit(total_area) - F.col("served") + exact_area).cast("double")
    rate = running.agg(F.max(left / sharing)).first()[0] or 0.0
    return F.least(supply, F.coalesce(area, F.lit(0.0)) * rate)


def _invert_schedule_integral() -> Column:
    """The moment at which the integral of `weights` reaches `demand`.

    Within a step the weight is linear, so its integral is a parabola. This form of the root also
    holds where the weight is constant.
    """
    weights = F.col("weights")
    areas = F.col("areas")
    demand = F.col("demand")
    steps = F.size(weights) - 1
    step = F.size(F.filter(F.slice(areas, 2, steps - 1), lambda area: area <= demand))
    start = weights[step]
    end = weights[step + 1]
    rest = (demand - areas[step]) * steps
    weight_then = F.sqrt(
        F.greatest(start * start + 2 * (end - start) * rest, F.lit(0.0))
    )
    within = F.coalesce(F.try_divide(2 * rest, start + weight_then), F.lit(0.0))
    return F.when(demand.isNotNull(), (step + F.least(within, F.lit(1.0))) / steps)
