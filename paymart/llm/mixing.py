"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Of all
rates that give each source its target of words, those are chosen that stay
closest to one in relative entropy. They are exponential in the document's size,
up to the largest number of copies allowed. The one unknown per source solves the
convex dual problem, found by Newton steps over counts of documents by size.

Rates are rounded to whole copies by adding them up along documents of rising
size: a document takes a copy whenever the sum passes a whole number. Neighbours
are of nearly equal size, so words stay on target. The sums run over many
separate runs of documents, and start from the phase that serves the source best.
What then is missing to the target is closed by changing the copies of a few documents.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paymart.llm.storage import stored

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
TOLERANCE = 1e-5
RUN_ROWS = 20_000
PHASES = 32
_UNIT = 1_000_000
_STEEPEST = 60.0
#: Documents per source, and their largest size, whose copies may be changed to close the last gap.
CLOSING_ROWS = 64
CLOSING_WORDS = 1 << 16


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Split ``total_share`` of all words among the sources by weight.

    Sources in order of code points, null last, take the weights in turn. No
    target exceeds ``max_copies`` times its source's size; what is cut off is
    shared again by weight among the others.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    left, open_names, targets = total_share * sum(sizes.values()), set(order), {}
    while open_names:
        unit = left / sum(weight[name] for name in sorted(open_names, key=order.index))
        full = {name for name in open_names if weight[name] * unit > max_copies * sizes[name]}
        for name in sorted(full or open_names, key=order.index):
            targets[name] = float(max_copies * sizes[name]) if full else weight[name] * unit
            left -= targets[name]
        open_names -= full or open_names
    return targets


def solve_tilts(
    counts: DataFrame,
    targets: dict[str | None, float],
    means: dict[str | None, float],
    documents: dict[str | None, int],
    max_copies: int = MAX_COPIES,
) -> dict[str | None, float]:
    """The tilt per source for which rates of exp(tilt * size / mean size), at most ``max_copies``, meet its target.

    ``counts`` has the number of documents per ``source`` and ``size``. Every
    step sums all sources' words and their slope at the present tilts in one
    distributed pass; a bracket keeps each Newton step inside known bounds.
    Sources that need all copies of everything have an infinite tilt.
    """
    spark = counts.sparkSession
    tilt = {name: 0.0 for name in targets if means[name] > 0}
    low, high = dict.fromkeys(tilt, -_STEEPEST), dict.fromkeys(tilt, _STEEPEST)
    waiting = {name for name in tilt if targets[name] < (1 - 1e-9) * max_copies * means[name] * documents[name]}
    tilt |= dict.fromkeys(tilt.keys() - waiting, math.inf)
    for _ in range(80):
        if not waiting:
            break
        now = spark.createDataFrame([(name, tilt[name], means[name]) for name in waiting], "source string, tilt double, mean double")
        rate = F.least(F.lit(float(max_copies)), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("mean"))))
        words = F.col("n") * F.col("size") * rate
        joined = counts.alias("c").join(F.broadcast(now.alias("t")), F.expr("c.source <=> t.source"))
        sums = joined.groupBy("c.source").agg(
            F.sum(words).alias("words"),
            F.sum(F.when(rate < max_copies, words * F.col("size") / F.col("mean")).otherwise(0.0)).alias("slope"),
        )
        for name, got, slope in sums.collect():
            gap = got - targets[name]
            if abs(gap) <= TOLERANCE * max(1.0, targets[name]) or high[name] - low[name] < 1e-9:
                waiting.discard(name)
                continue
            (high if gap > 0 else low)[name] = tilt[name]
            step = tilt[name] - got * math.log(got / targets[name]) / slope if slope > 0 and got > 0 < targets[name] else math.inf
            tilt[name] = step if low[name] < step < high[name] else (low[name] + high[name]) / 2
    return tilt


def closing_changes(gap: int, sizes: list[int], copies: list[int], max_copies: int = MAX_COPIES) -> list[int]:
    """Copies to add to each document, or take away, so that the words change by as near to ``gap`` as can be.

    All sums that the first documents can reach are kept as the bits of a number.
    """
    zero = sum(s * c for s, c in zip(sizes, copies))
    reached = [1 << zero]
    for size, own in zip(sizes, copies):
        start = reached[-1] >> own * size
        reached.append(reduce(or_, (start << k * size for k in range(max_copies + 1))))
    goal = max(0, zero + gap)
    above, below = reached[-1] >> goal, reached[-1] & ((1 << goal) - 1)
    up = (above & -above).bit_length() - 1 if above else math.inf
    down = goal - below.bit_length() + 1 if below else math.inf
    at, changes = goal + up if up <= down else goal - down, []
    for i in range(len(sizes) - 1, -1, -1):
        steps = sorted(range(-copies[i], max_copies - copies[i] + 1), key=abs)
        step = next(s for s in steps if at >= s * sizes[i] and reached[i] >> (at - s * sizes[i]) & 1)
        changes.append(step)
        at -= step * sizes[i]
    return changes[::-1]


def _closed(rows: DataFrame, gaps: dict[str | None, int], max_copies: int) -> DataFrame:
    """Change the ``copies`` of a few documents of each source so that its words grow by its gap."""
    first = Window.partitionBy("source").orderBy(F.xxhash64("id", F.lit("gap")), "id")
    fit = rows.filter(F.col("id").isNotNull() & F.col("size").between(1, CLOSING_WORDS)).withColumn("place", F.row_number().over(first))
    by_source: dict[str | None, dict] = {name: {} for name in gaps}
    for source, key, size, copies in fit.filter(F.col("place") <= CLOSING_ROWS + 1).select("source", "id", "size", "copies").collect():
        if source in by_source:
            by_source[source].setdefault(key, []).append((size, copies))
    changes = []
    for source, found in by_source.items():
        # Rows that repeat an id stay as they are; they lie next to each other, so only the last id may have more of them.
        single = [(key, *same[0]) for key, same in found.items() if len(same) == 1][:CLOSING_ROWS]
        steps = closing_changes(gaps[source], [s for _, s, _ in single], [c for _, _, c in single], max_copies)
        changes += [(key, step) for (key, _, _), step in zip(single, steps) if step]
    kinds = StructType([StructField("changed", rows.schema["id"].dataType), StructField("step", LongType())])
    changed = rows.sparkSession.createDataFrame(changes, kinds)
    rows = rows.join(F.broadcast(changed), F.col("id") == F.col("changed"), "left")
    return rows.withColumn("copies", F.col("copies") + F.coalesce("step", F.lit(0))).drop("changed", "step")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Decide how many copies of every document the mix takes.

    Returns one row per input row: the id, ``size`` in words (0 for null or
    empty texts), ``source_size``, ``target``, ``rate``, ``copies`` and
    ``taken``, the words of all copies. Null is a source of its own. Documents without
    words take one copy. Rows that repeat an id are mixed as separate documents.
    The number of sources, each with its weight and ``CLOSING_ROWS`` documents, must fit the driver; nothing
    else is gathered there. The same rows always give the same copies.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size")), "sizes")
    counts = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    totals = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")), F.sum("n")).collect()
    sizes = {name: words for name, words, _ in totals}
    means = {name: words / n for name, words, n in totals}
    targets = source_targets(sizes, weights, total_share, max_copies)
    tilts = solve_tilts(counts, targets, means, {name: n for name, _, n in totals}, max_copies)
    facts = spark.createDataFrame(
        [(name, sizes[name], targets[name], round(tilts.get(name, 0.0), 9), means[name], -(-n // RUN_ROWS)) for name, _, n in totals],
        "source string, source_size long, target double, tilt double, mean double, runs long",
    )
    rows = sized.alias("s").join(F.broadcast(facts.alias("f")), F.expr("s.source <=> f.source")).drop(F.col("f.source"))
    tilted = F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("mean")))
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.least(F.lit(float(max_copies)), tilted))
    rows = rows.withColumn("rate", rate).withColumn("units", F.round(F.col("rate") * _UNIT).cast("long"))
    run = F.pmod(F.xxhash64("id", F.lit("run")), F.col("runs"))
    before = Window.partitionBy("source", run).orderBy("size", F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, 0)
    rows = stored(rows.withColumn("total", F.sum("units").over(before)), "rates")
    copies = lambda phase: F.floor((F.col("total") + phase) / _UNIT) - F.floor((F.col("total") - F.col("units") + phase) / _UNIT)
    phases = [_UNIT * k // PHASES for k in range(PHASES)]
    tried = rows.groupBy("source").agg(*[F.sum(F.col("size") * copies(F.lit(p))).alias(f"p{p}") for p in phases]).collect()
    best = [(r[0], min(phases, key=lambda p: (abs(r[f"p{p}"] - targets[r[0]]), p))) for r in tried]
    chosen = spark.createDataFrame(best, "source string, phase long")
    rows = rows.alias("s").join(F.broadcast(chosen.alias("f")), F.expr("s.source <=> f.source")).drop(F.col("f.source"))
    rows = rows.withColumn("copies", copies(F.col("phase")))
    taken = {r[0]: r[f"p{phase}"] for r, (_, phase) in zip(tried, best)}
    gaps = {name: round(targets[name] - words) for name, words in taken.items() if targets[name] and name in tilts}
    rows = _closed(rows, {name: gap for name, gap in gaps.items() if gap}, max_copies)
    return rows.select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", "rate", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of a mix: every row as many times as ``mix`` takes copies of its id, none for 0.

    Rows that share an id all take the largest number of copies given for it.
    """
    copies = mix.filter("copies > 0").groupBy(F.col(id_col).alias("_mix_id")).agg(F.max("copies").cast("int").alias("_mix_copies"))
    joined = docs.join(copies, F.col(id_col).eqNullSafe(F.col("_mix_id")))
    return joined.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), "_mix_copies"))).select(*[docs[c] for c in docs.columns])
