"""Mixing sources to target weights by hierarchical budgeting.

A token budget is passed down a tree of domains, languages and sources by
their weights. A branch that cannot use its share, even when its documents are
repeated as often as allowed, leaves the rest to its siblings, and only what
all siblings together cannot use goes back to the level above. Each source
then takes whole epochs of its documents and, from one more epoch in a seeded
order, the first documents that fit the rest of its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.tables import read_documents, saved

LEVELS = ("domain", "lang", "source")
#: Sources by domain; all others are web crawls.
DOMAINS = {"reference": ("src1", "src2", "src3"), "forums": ("src4", "src5", "src6", "src7")}
#: Target weights of domains and languages. Values without one get their natural share.
WEIGHTS = {"domain": {"web": 0.6, "reference": 0.2, "forums": 0.2}, "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}}
UNKNOWN = "unknown"
ROUNDING = 1e-9
ORDER_PARTS = 1024


def share_out(budget: float, weights: Sequence[float], capacities: Sequence[float]) -> list[float]:
    """Split a budget by weights; what exceeds one's capacity goes to the others by their weights."""
    parts, open_ = [0.0] * len(weights), [i for i, w in enumerate(weights) if w > 0]
    while open_ and budget > 0:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if budget * weights[i] >= capacities[i] * total]
        if not full:
            for i in open_:
                parts[i] = budget * weights[i] / total
            break
        for i in full:
            parts[i] = capacities[i]
        budget -= sum(capacities[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return parts


def leaf_budgets(
    leaves: Mapping[tuple[str, ...], int], weights: Mapping[str, Mapping[str, float]], levels: Sequence[str], budget: float, epochs: int
) -> dict[tuple[str, ...], float]:
    """The budget of every leaf, from the tokens it has."""
    branches: dict[str, dict[tuple[str, ...], int]] = {}
    for path, tokens in leaves.items():
        branches.setdefault(path[0], {})[path[1:]] = tokens
    names = sorted(branches)
    tokens = [sum(branches[name].values()) for name in names]
    stated = weights.get(levels[0], {})
    natural = [stated.get(name, n / max(sum(tokens), 1)) for name, n in zip(names, tokens, strict=True)]
    parts = share_out(budget, natural, [n * epochs for n in tokens])
    if len(levels) == 1:
        return {(name,): part for name, part in zip(names, parts, strict=True)}
    return {
        (name, *path): part
        for name, own in zip(names, parts, strict=True)
        for path, part in leaf_budgets(branches[name], weights, levels[1:], own, epochs).items()
    }


def mix(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    budget: int | None = None,
    epochs: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Documents in the target mixture, a document once for each epoch that takes it.

    ``levels`` names the tree's levels from the top and gives each one's
    column expression; a null there counts as ``unknown``. ``weights`` are by
    level and value. Tokens are counted as words separated by white space;
    ``budget`` is by default what the documents hold. The last epoch's
    documents stop before the first that would exceed the budget; documents
    without a token cost nothing, and rows with the same identifier are taken
    or left together.

    Returns the documents' own columns and ``epoch``, from 0 (in place of any
    column of that name). One small row
    per leaf passes through the driver.
    """
    spark, names = documents.sparkSession, list(levels)
    leaf = F.struct(*[F.coalesce(c.cast("string"), F.lit(UNKNOWN)).alias(n) for n, c in levels.items()])
    text = F.trim(F.translate("text", "\t\n\x0b\f\r", "     "))
    tokens = F.when(F.length(text) > 0, F.size(F.split(text, " +"))).otherwise(0)
    slim = saved(documents.select(leaf.alias("leaf"), tokens.cast("long").alias("tokens"), "doc_id"), "token-counts")
    totals = {tuple(r["leaf"]): r["tokens"] for r in slim.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).collect()}
    if not totals:
        return documents.withColumn("epoch", F.lit(0))
    budgets = leaf_budgets(totals, weights, names, sum(totals.values()) if budget is None else budget, epochs)
    rows = []
    for path, part in budgets.items():
        # A budget that rounding left just short of a whole epoch still buys it.
        whole = min(int(part / totals[path] + ROUNDING), epochs) if totals[path] else 1
        rows.append((*path, whole, max(int(part - whole * totals[path] + ROUNDING), 0)))
    schema = ", ".join(f"{n} string" for n in names) + ", whole int, rest long"
    plan = spark.createDataFrame(rows, schema).select(F.struct(*names).alias("leaf"), "whole", "rest")

    place = F.xxhash64(F.lit(seed), F.col("whole"), F.col("doc_id"))
    # Tokens by parts of the order find the part where a budget ends; only that part is gone through row by row.
    part = F.shiftright(place, 54)
    placed = slim.join(F.broadcast(plan.filter("rest > 0")), "leaf").select("leaf", "tokens", "rest", place.alias("place"), part.alias("part"))
    upto = Window.partitionBy("leaf").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = placed.groupBy("leaf", "part").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    parts = parts.withColumn("upto", F.sum("tokens").over(upto)).filter("upto > rest")
    last = parts.groupBy("leaf").agg(F.min("part").alias("part"), F.min_by(F.col("upto") - F.col("tokens"), "part").alias("before"))
    along = Window.partitionBy("leaf").orderBy("place")
    ends = (
        placed.join(F.broadcast(last), ["leaf", "part"])
        .withColumn("upto", F.col("before") + F.sum("tokens").over(along))
        .filter("upto > rest")
        .groupBy("leaf")
        .agg(F.min("place").alias("end"))
    )
    # One row per leaf.
    cuts = plan.join(ends, "leaf", "left").select(
        "leaf", "whole", F.when(F.col("rest") > 0, F.coalesce("end", F.lit(2**63 - 1))).otherwise(F.lit(-(2**63))).alias("end")
    )
    plan_columns = F.broadcast(cuts.select(F.struct("leaf", "whole", "end").alias("_mix")))
    row = F.struct(*[c for c in documents.columns if c != "epoch"]).alias("_row")
    chosen = documents.select(row, leaf.alias("_leaf"), F.col("doc_id").alias("_id")).join(plan_columns, F.col("_leaf") == F.col("_mix.leaf"))
    taken = F.xxhash64(F.lit(seed), F.col("_mix.whole"), F.col("_id")) < F.col("_mix.end")
    copies = F.col("_mix.whole") + taken.cast("int")
    return chosen.select("_row", copies.alias("_copies")).filter("_copies > 0").select(
        "_row.*", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("epoch")
    )


def document_levels() -> dict[str, Column]:
    """The tree of the documents table: the domain of the source, the language and the source."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixture_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed to the target weights: doc_id, domain, lang, source and epoch."""
    levels = document_levels()
    mixed = mix(read_documents(spark, sf_dir), levels, WEIGHTS)
    return mixed.select("doc_id", levels["domain"].alias("domain"), "lang", "source", "epoch")
