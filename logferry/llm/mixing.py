"""Mix sources according to target weights, with exact word budgets.

Each document gets a hash-based sort key, `draw`. Within a source, documents are range-sorted by
that key, and a distributed prefix sum of their sizes gives each one's start offset. A source's
budget is a number of full epochs plus a remainder, which is filled in that order. Once a source's
cutoff is known, each document's repeat count follows from its own sort key, so the texts don't
need to be shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.llm.corpus import doc_id, doc_key, join_and_deduplicate, repeat_rows, text
from logferry.llm.prefix_sums import prefix_sums
from logferry.operators.joins import join_lookup
from logferry.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign the weights round-robin to the sources, in code point order with nulls last."""
    sources = docs.select(_source_as_string()).distinct()
    ranked = prefix_sums(sources, [], [F.asc_nulls_last("source")], place=F.lit(1))
    weight = F.get(F.lit(list(weights)), (F.col("place") % len(weights)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document, including repeats.

    `weights` has a `weight` per `source`. The total budget, `share` times the corpus word count, is
    allocated to the sources by weight. Each source is capped at `max_epochs` times its size, and
    any shortfall is redistributed to the others by weight. Each source contributes its `target`,
    rounded to a whole word.

    Returns each row's `doc_id`, `source`, `size`, `source_size`, `target` and `taken`, followed by
    its `key`, its sort key `draw` and the number of full `epochs` of its source.

    A null or blank text has size 0. Null is treated as a regular source. A source without a
    positive weight contributes nothing, and multiple weights for one source are summed. Duplicate
    rows and rows with null ids all count; ties on `draw` are broken by size and text. Other columns
    are ignored, and empty input gives an empty result.
    """
    size = (
        F.zeroifnull(F.regexp_count(text(), F.lit(_WORD_PATTERN)))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize(
        docs.select(doc_key(), _null_safe_source_key(), size), "sizes"
    )
    targets = _compute_source_targets(doc_sizes, weights, share, max_epochs)

    with_sort_key = doc_sizes.withColumn(
        "draw", _shuffle_hash(F.col("key.doc_id"), seed)
    )
    with_offsets = prefix_sums(
        with_sort_key, ["group"], ["draw", "size", "key"], start="size"
    )

    epochs = F.expr("budget div greatest(source_size, 1)")
    remainder = F.col("budget") - epochs * F.col("source_size")
    last_epoch_words = F.greatest(F.lit(0), F.least("size", remainder - F.col("start")))
    return join_lookup(with_offsets, targets, "group").select(
        "key.doc_id",
        "group.source",
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + last_epoch_words).alias("taken"),
        "key",
        "draw",
        epochs.alias("epochs"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row once per epoch that samples it.

    If a budget ends inside a document, that copy is truncated after the last sampled word, and its
    `n_chars` column, if present, is updated. Null and blank texts are dropped. Duplicate rows and
    rows with null ids all count, other columns are kept, and empty input gives an empty result.

    The texts are joined to a lookup table with one row per source. Only documents whose sort key
    equals their source's cutoff are joined by document key.
    """
    sampled = plan_mix(docs, weights, share, max_epochs, seed).filter("taken > 0")
    plan = materialize(sampled.withColumn("group", _null_safe_source_key()), "plan")
    sort_key = F.col("draw")
    in_last_epoch = F.col("taken") > F.col("epochs") * F.col("size")
    max_sort_keys = plan.groupBy("group", "epochs").agg(
        F.max(F.when(in_last_epoch, sort_key)).alias("cut")
    )
    cutoffs = materialize(max_sort_keys, "cuts")
    is_at_cutoff = sort_key.eqNullSafe(F.col("cut"))

    packed = docs.select(
        _null_safe_source_key(),
        _shuffle_hash(doc_id(), seed),
        F.struct("*").alias("doc"),
    )
    rows = join_lookup(packed, cutoffs, "group")
    n_copies = F.col("epochs").cast("int") + F.when(
        sort_key < F.col("cut"), 1
    ).otherwise(0)
    full_docs = rows.filter(
        ~is_at_cutoff & F.col("doc.text").cast("string").rlike(_WORD_PATTERN)
    )
    copies = full_docs.withColumn("copy", F.explode(F.array_repeat(F.lit(0), n_copies)))

    cutoff_plan = join_lookup(plan, cutoffs.drop("epochs"), "group").filter(
        is_at_cutoff
    )
    cutoff_docs = apply_mix(rows.filter(is_at_cutoff).select("doc.*"), cutoff_plan)
    return copies.select("doc.*").union(cutoff_docs)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build a mix like `mix_documents`, from any subset of a plan or one with modified `taken`.

    Each document is joined by its key. For duplicate rows, one row is used for all copies.
    """
    join_key = F.struct(F.col("key"), F.col("source")).alias("key")
    allocations = plan.groupBy(join_key).agg(
        F.count("*").alias("copies"),
        F.max("size").alias("size"),
        F.sum("taken").alias("taken"),
    )
    rows = docs.select(
        F.struct(doc_key(), _source_as_string()).alias("key"),
        F.struct("*").alias("doc"),
    )
    sampled = join_and_deduplicate(
        rows, materialize(allocations.filter(F.col("taken") > 0), "takes")
    )
    copies = repeat_rows(sampled, F.expr("(taken + size - 1) div size"))
    with_remaining = copies.withColumn(
        "left", F.col("taken") - F.col("copy") * F.col("size")
    )

    n_words = F.col("left").cast("int")
    pieces = F.split(
        F.col("doc.text").cast("string"), F.lit(_WORD_END_PATTERN), n_words + 1
    )
    truncated_text = F.array_join(F.slice(pieces, 1, n_words), "")
    overrides = {"text": truncated_text, "n_chars": F.length(truncated_text)}

    def build_output_column(name: str, dtype: str) -> Column:
        original = F.col("doc").getField(name)
        if name not in overrides or dtype not in ("string", "int", "bigint"):
            return original.alias(name)
        is_truncated = F.col("left") < F.col("size")
        return (
            F.when(is_truncated, overrides[name].cast(dtype))
            .otherwise(original)
            .alias(name)
        )

    return with_remaining.select(
        *(build_output_column(name, dtype) for name, dtype in docs.dtypes)
    )


def _shuffle_hash(id_col: Column, seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(seed), id_col)).alias("draw")


def _source_as_string() -> Column:
    return F.col("source").cast("string").alias("source")


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(_source_as_string()).alias("group")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target and whole-word budget without collecting the sources."""
    weight = F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight")
    source_sizes = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    weighted = source_sizes.join(
        weights.groupBy(_null_safe_source_key()).agg(weight), "group", "left"
    ).fillna(0.0)
    sources = materialize(
        weighted.withColumn("cap", F.col("source_size") * max_epochs), "sources"
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: sources hit their caps in order of cap / weight. Each capped source raises the
    # level (words per unit weight) for the rest until one can meet it, so the true level is the max.
    by_cap_ratio = [F.col("cap") / F.col("weight"), "group"]
    cumulative = prefix_sums(
        sources.filter("weight > 0"), [], by_cap_ratio, given="cap", gone="weight"
    )
    remaining_words = F.lit(total_words) * share - F.col("given")
    level = cumulative.agg(
        F.max(F.try_divide(remaining_words, F.lit(total_weight) - F.col("gone")))
    ).first()[0]

    target = F.least(F.col("cap").cast("double"), F.col("weight") * (level or 0.0))
    budget = F.floor(target + 0.5)
    return sources.select(
        "group", "source_size", target.alias("target"), budget.alias("budget")
    )
