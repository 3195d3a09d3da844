"""Mixing overlapping sources to target weights by a flow of least cost.

Documents are summed up by membership pattern (the set of sources they belong to). Words
flow from the patterns to the sources' targets; each further pass over a pattern's
documents costs more than the one before, so words repeat only where a target can't be met
otherwise. Each pattern then gives whole passes over its documents and, for the rest,
documents drawn in an order that a seed fixes.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERNS = 10_000  # membership patterns at most; they are summed up on the driver
DIGITS = 1024  # steps of the draw's order that are summed up at once
ROUNDS = 3  # of drawing documents for what is still missing


def quotas(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Targets that share ``total`` by weight, none above ``most`` times its source's size.

    What is above goes to the other sources by their weights, until none is above.
    """
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, most * sum(sizes))
    while free:
        weight = sum(weights[k] for k in free)
        full = {k for k in free if left * weights[k] / weight >= most * sizes[k]}
        for k in full or free:
            targets[k] = float(most * sizes[k] if full else left * weights[k] / weight)
        if not full:
            break
        left -= sum(targets[k] for k in full)
        free -= full
    return targets


def cheapest_flow(
    supply: dict[frozenset, int], demand: dict[Hashable, int], passes: int
) -> dict[tuple[frozenset, Hashable], int]:
    """Words from each pattern to each of its sources: as many as fit, with the fewest repeats.

    Only repeats cost, more with each pass. So the flow of least cost first fills what one
    pass over all patterns can fill, by shortest augmenting paths, then opens the next pass.
    """
    flow: dict[tuple[frozenset, Hashable], int] = defaultdict(int)
    open_demand = dict(demand)
    for _ in range(passes):
        room = dict(supply)
        while path := _augmenting_path(room, open_demand, flow):
            amount = min(room[path[0]], open_demand[path[-1]])
            amount = min([amount, *(flow[path[k + 1], path[k]] for k in range(1, len(path) - 1, 2))])
            for k in range(0, len(path) - 1, 2):
                flow[path[k], path[k + 1]] += amount
                if k:
                    flow[path[k], path[k - 1]] -= amount
            room[path[0]] -= amount
            open_demand[path[-1]] -= amount
    return {arc: amount for arc, amount in flow.items() if amount}


def _augmenting_path(room: dict, open_demand: dict, flow: dict) -> list | None:
    """Pattern, source, pattern, ... source: from a pattern with words left to a source short of them."""
    carriers = defaultdict(list)
    for (pattern, source), amount in flow.items():
        if amount:
            carriers[source].append(pattern)
    before: dict = {pattern: None for pattern, left in room.items() if left}
    queue, reached = deque(before), {}
    while queue:
        pattern = queue.popleft()
        for source in pattern:
            if source in reached:
                continue
            reached[source] = pattern
            if open_demand[source]:
                path = [source]
                while pattern is not None:
                    path += [pattern] if before[pattern] is None else [pattern, before[pattern]]
                    pattern = None if before[pattern] is None else reached[before[pattern]]
                return path[::-1]
            for other in carriers[source]:
                if other not in before:
                    before[other] = source
                    queue.append(other)
    return None


def mix(sized: DataFrame, weights: Sequence[float], share: float, passes: int, id: str = "doc_id", seed: int = 0):
    """How often the mix takes each document, and each source's size and target.

    ``sized`` has ``id``, ``size`` (words) and ``sources`` (an array of names, in which null is
    a source too); it should be a stored table, as it is read several times. ``weights`` are
    given to the sources by code point, null last, and repeat. The mix holds ``share`` times all
    words, at most ``passes`` times each document. An empty document, or one without sources,
    is taken 0 times. Rows that repeat an id are drawn together. Reruns agree.

    Returns ``sized`` with a column ``copies``, and a list of (source, size, target).
    """
    spark = sized.sparkSession
    rows = sized.withColumns({
        "_pattern": F.to_json(F.struct(F.array_sort(F.array_distinct("sources")).alias("s")), {"ignoreNullFields": "false"}),
        "_order": F.pmod(F.xxhash64(F.lit(seed), F.col(id)), F.lit(DIGITS * DIGITS)),
    })
    filled = rows.where("size > 0 and size(sources) > 0")
    found = filled.groupBy("_pattern").agg(F.sum("size").alias("size"), F.first("sources").alias("sources"))
    found = found.limit(PATTERNS + 1).collect()
    if len(found) > PATTERNS:
        raise ValueError(f"more than {PATTERNS} membership patterns")
    supply = {frozenset(r.sources): r.size for r in found}
    names = sorted({s for p in supply for s in p}, key=lambda s: (s is None, s or ""))
    sizes = [sum(n for p, n in supply.items() if s in p) for s in names]
    targets = quotas(sizes, [weights[k % len(weights)] for k in range(len(names))], share * sum(supply.values()), passes)
    flow = cheapest_flow(supply, {s: round(t) for s, t in zip(names, targets, strict=True)}, passes)

    left, whole = {}, {}
    for r in found:
        taken = sum(flow.get((frozenset(r.sources), s), 0) for s in set(r.sources))
        whole[r._pattern], left[r._pattern] = divmod(taken, r.size)
    plan = "_pattern string, whole int"
    rows = rows.join(F.broadcast(spark.createDataFrame(list(whole.items()), plan)), "_pattern", "left")
    drawn = F.lit(False)
    for k in range(ROUNDS):
        left = {p: n for p, n in left.items() if n}
        if not left:
            break
        limits = F.broadcast(spark.createDataFrame(list(left.items()), f"_pattern string, _left{k} long"))
        rows = rows.join(limits, "_pattern", "left")
        fits = ~drawn & F.col("size").between(1, F.col(f"_left{k}"))
        cuts, left = _cuts(rows.where(fits), left)
        rows = rows.join(F.broadcast(spark.createDataFrame(cuts, f"_pattern string, _cut{k} long")), "_pattern", "left")
        drawn = drawn | F.coalesce(fits & (F.col("_order") < F.col(f"_cut{k}")), F.lit(False))
    # One more document, if it brings the total nearer to its target than it is now.
    limits = F.broadcast(spark.createDataFrame([*left.items(), ("", 0)], "_pattern string, _left long"))
    rows = rows.join(limits, "_pattern", "left")
    near = F.struct(F.abs(F.col("size") - F.col("_left")).alias("off"), "size", "_order")
    fits = ~drawn & (F.col("size") > 0) & (F.col("size") < 2 * F.col("_left"))
    last = [tuple(r) for r in rows.where(fits).groupBy("_pattern").agg(F.min(near)).collect()]
    last = F.broadcast(spark.createDataFrame(last, "_pattern string, _last struct<off:long,size:long,_order:long>"))
    rows = rows.join(last, "_pattern", "left")
    drawn = drawn | F.coalesce(fits & (near == F.col("_last")), F.lit(False))
    copies = F.coalesce("whole", F.lit(0)) + drawn.cast("int")
    copies = F.when(F.col("size") > 0, copies).otherwise(0).alias("copies")
    return rows.select(*sized.columns, copies), list(zip(names, sizes, targets, strict=True))


def _cuts(rows: DataFrame, left: dict[str, int]) -> tuple[list[tuple[str, int]], dict[str, int]]:
    """For each pattern, up to where its documents are drawn so as not to pass ``left``; and what is then left."""
    cut = dict.fromkeys(left, 0)
    for width in (DIGITS, 1):
        digit = F.floor(F.col("_order") / width).alias("digit")
        sums = defaultdict(list)
        for r in rows.groupBy("_pattern", digit).agg(F.sum("size").alias("size")).collect():
            sums[r._pattern].append((r.digit, r.size))
        left = dict(left)
        for pattern, steps in sums.items():
            for digit_at, size in sorted(steps):
                if size > left[pattern]:
                    cut[pattern] = digit_at * width
                    break
                left[pattern] -= size
            else:
                cut[pattern] = (max(steps)[0] + 1) * width
        if width > 1:
            step = F.broadcast(rows.sparkSession.createDataFrame(list(cut.items()), "_pattern string, _from long"))
            rows = rows.join(step, "_pattern").where(f"_order >= _from and _order < _from + {width}").drop("_from")
    return list(cut.items()), left
