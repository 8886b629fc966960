"""Mixing sources to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F

from lintab.llm.tables import SPACE, saved

#: Most leaves whose totals are gathered to plan the budget.
MAX_LEAVES = 100_000


@dataclass(frozen=True)
class Share:
    """A node's weight among its siblings; children that aren't listed weigh ``default``."""

    weight: float = 1.0
    children: dict[str, "Share"] = field(default_factory=dict)
    default: float = 1.0

    def child(self, name: str) -> "Share":
        return self.children.get(name) or Share(self.default)


def fill(budget: float, weights: list[float], room: list[float]) -> list[float]:
    """Split ``budget`` by ``weights``; what exceeds a sibling's ``room`` goes to the others by their weights."""
    given, open_ = [0.0] * len(weights), {i for i, w in enumerate(weights) if w > 0 and room[i] > 0}
    left = budget
    while open_ and left > 1e-9:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= room[i]}
        if not full:
            for i in open_:
                given[i] = left * weights[i] / total
            break
        for i in full:
            given[i] = room[i]
        left -= sum(room[i] for i in full)
        open_ -= full
    return given


def plan_budget(supply: dict[tuple[str, ...], int], budget: float, shares: Share, max_epochs: int) -> dict[tuple[str, ...], int]:
    """Tokens to take from each leaf.

    Weights are passed from the root to the leaves.  A leaf gives at most
    ``max_epochs`` times its tokens; what it lacks goes to its siblings, and
    only what these can't give either goes to the siblings of their ancestors.
    """

    def room(leaves: dict, share: Share) -> float:
        """What a subtree can give, without the leaves of weight 0."""
        if () in leaves:
            return float(leaves[()] * max_epochs)
        return sum(room(sub, share.child(name)) for name, sub in split(leaves).items() if share.child(name).weight > 0)

    def split(leaves: dict) -> dict[str, dict]:
        subs: dict[str, dict] = {}
        for path, tokens in leaves.items():
            subs.setdefault(path[0], {})[path[1:]] = tokens
        return dict(sorted(subs.items()))

    def give(leaves: dict, share: Share, amount: float, path: tuple) -> dict:
        if () in leaves:
            return {path: int(amount)}
        subs = split(leaves)
        parts = fill(amount, [share.child(n).weight for n in subs], [room(s, share.child(n)) for n, s in subs.items()])
        return {k: v for (n, s), part in zip(subs.items(), parts) for k, v in give(s, share.child(n), part, (*path, n)).items()}

    return give(supply, shares, budget, ()) if supply else {}


def mix(
    docs: DataFrame, levels: dict[str, Column], shares: Share, budget_share: float, max_epochs: int = 4, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``docs`` with the levels' values ``mix_<name>``, ``mix_tokens`` and ``mix_copies``: how often each document is to occur.

    ``levels`` names the tree's levels from the top, each a column over ``docs``.
    The budget is ``budget_share`` of all tokens (words).  Every leaf gives whole
    epochs first and then the prefix of one more epoch, in an order drawn from
    the seed, the epoch and the document id, up to its part of the budget; it
    never exceeds that part.  Null levels count as ``unknown``, null texts as
    empty.  Rows with the same id stand or fall together.

    The order's position is found on ids and counts alone, in blocks, so that a
    leaf with most of the rows is no single task's work; the texts aren't moved.
    """
    names = [f"mix_{name}" for name in levels]
    text = F.coalesce(F.col(text_col), F.lit(""))
    tokens = F.size(F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")).cast("long")
    leaf_cols = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in zip(names, levels.values())]
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    slim = saved(docs.select(*leaf_cols, key.alias("key"), tokens.alias("tokens")), "mix")

    totals = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).limit(MAX_LEAVES + 1).collect()
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"more than {MAX_LEAVES} leaves; name fewer levels or merge rare values")
    supply = {tuple(r[n] for n in names): r["tokens"] for r in totals}
    plan = plan_budget(supply, budget_share * sum(supply.values()), shares, max_epochs)
    rows = [(*leaf, plan[leaf] // max(1, have), plan[leaf] - plan[leaf] // max(1, have) * have) for leaf, have in supply.items()]
    schema = ", ".join([*(f"{n} string" for n in names), "_epochs long", "_rest long"])
    leaves = docs.sparkSession.createDataFrame(rows, schema)

    order = lambda key: F.xxhash64(F.lit(seed), F.col("_epochs"), key)
    blocks = 1 + sum(r["n"] for r in totals) // 100_000
    dealt = slim.join(F.broadcast(leaves), names).where("_rest > 0").select(*names, "_rest", "tokens", order(F.col("key")).alias("draw"))
    dealt = dealt.withColumn("block", F.floor((F.col("draw").cast("double") / float(1 << 64) + 0.5) * blocks))
    sums = dealt.groupBy(*names, "block").agg(F.sum("tokens").alias("block_tokens"))
    before = Window.partitionBy(*names).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*names, "block", F.coalesce(F.sum("block_tokens").over(before), F.lit(0)).alias("before"))
    upto = F.sum("tokens").over(Window.partitionBy(*names, "block").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0))
    cuts = dealt.join(sums, [*names, "block"]).withColumn("upto", F.col("before") + upto).where("upto <= _rest").groupBy(*names).agg(F.max("draw").alias("_cut"))
    # One row for each leaf, of which there are MAX_LEAVES at most.
    leaves = F.broadcast(leaves.join(cuts, names, "left"))

    columns = [c for c in docs.columns if c not in (*names, "mix_tokens", "mix_copies")]
    tagged = docs.select(*columns, *leaf_cols, tokens.alias("mix_tokens"), key.alias("_key"))
    copies = F.col("_epochs") + F.when(order(F.col("_key")) <= F.col("_cut"), 1).otherwise(0)
    return tagged.join(leaves, names).select(*columns, *names, "mix_tokens", copies.cast("int").alias("mix_copies"))
