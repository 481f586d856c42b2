"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Documents are repeated or dropped so that each source contributes its target word count. The
solution that minimizes relative entropy from sampling every document once gives each document the
sampling rate ``min(max_copies, exp(tilt * size))``. The tilts, one per source, solve the convex
dual. The same change in word count costs less entropy in one long document than in many short
ones, so downsampling drops long documents first and upsampling repeats them first.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions import quoted
from tallyweave.llm.batches import iter_with_memory_release
from tallyweave.llm.scratch import materialize
from tallyweave.llm.words import WORD_PATTERN
from tallyweave.operators.joins import lookup
from tallyweave.operators.ranking import number_rows

MAX_COPIES = 3
TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 120
DOCUMENTS_PER_BATCH = 512

_STEPS_PER_TABLE = 3
_MAX_TILT = 50.0
_ADDED_COLUMNS = ("size", "source_size", "target", "rate", "copies")

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Null text counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def mix(docs: DataFrame, weights: Weights, max_copies: int = MAX_COPIES) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged once per copy from :func:`with_copies`."""
    sized_df = docs.select(
        F.struct("*").alias("row"), "source", word_count("text").alias("size")
    )
    copies_df = with_copies(sized_df, weights, max_copies)
    repeats = F.explode(F.array_repeat(F.lit(0), "copies"))
    return copies_df.select("row", repeats).select("row.*")


def with_copies(
    df: DataFrame, weights: Weights, max_copies: int = MAX_COPIES, fraction: float = 1.0
) -> DataFrame:
    """Add each row's sampling ``rate``, integer ``copies``, ``source_size`` and ``target``.

    ``df`` must have ``source`` and ``size`` columns. A budget of ``fraction`` times the total size
    is allocated to the sources by weight. Each target is capped at ``max_copies`` times the source
    size, and the excess is redistributed to the other sources. ``weights`` either maps sources to
    weights, defaulting to 0, or is a list assigned round-robin to the sources in code-point order.

    A null source is treated as its own source and sorts last. A null size counts as 0, and a row of
    size 0 gets one copy. Duplicate rows are separate documents. Existing columns with the output
    names are overwritten. The result does not depend on partitioning. A source deviates from its
    target by at most half a document per batch of ``DOCUMENTS_PER_BATCH``, usually half of one of
    its shortest. Empty input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or max_copies < 1 or fraction < 0:
        raise ValueError(
            "weights and share must not be negative, and max_copies at least 1"
        )
    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in _ADDED_COLUMNS
    ]
    sized_df = df.select(
        F.struct(*passthrough_cols).alias("row"),
        F.col("source").cast("string").alias("source"),
        F.zeroifnull("size").cast("long").alias("size"),
    )
    # Equal-sized documents share a rate, so even a large source reduces to a few thousand rows.
    histogram = materialize(
        sized_df.groupBy("source", "size").agg(F.count("*").alias("n"))
    )
    sources = _with_targets(
        _assign_source_weights(histogram.rows, weights), max_copies, fraction
    )
    tilts = _solve_dual(histogram.rows, sources, max_copies)
    histogram.discard()
    rates_df = lookup(sized_df, tilts, ["source"]).withColumn(
        "rate", F.round(_sampling_rate(max_copies), 7)
    )
    return _round_with_error_diffusion(rates_df.drop("tilt")).select(
        "row.*", *_ADDED_COLUMNS
    )


def _assign_source_weights(histogram: DataFrame, weights: Weights) -> DataFrame:
    sources = histogram.groupBy("source").agg(
        F.expr("sum(n * size) AS source_size"),
        F.ceil(F.sum("n") / DOCUMENTS_PER_BATCH).alias("lots"),
    )
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = histogram.sparkSession.createDataFrame(
            rows, "source STRING, weight DOUBLE"
        )
        return materialize(
            lookup(sources, weights_df, ["source"]).fillna(0.0, "weight")
        ).rows
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    weight_col = F.lit([float(weight) for weight in weights])[weight_index]
    numbered_df = number_rows(sources, [F.col("source").asc_nulls_last()])
    return numbered_df.withColumn("weight", weight_col).drop("position")


def _with_targets(sources: DataFrame, max_copies: int, fraction: float) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    The words per unit of weight are increased until no additional source reaches its cap.
    """
    cap = F.col("source_size") * max_copies
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * words_per_weight)
            )
        words_per_weight = (fraction * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _solve_dual(histogram: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt``.

    The solver state stays in a DataFrame because the number of sources is unbounded.
    """
    initial_tilt = (
        F.when(F.col("target") >= F.col("source_size") * max_copies, _MAX_TILT)
        .when(F.col("target") == 0, -_MAX_TILT)
        .otherwise(0.0)
    )
    bracket = {"low": F.lit(-_MAX_TILT), "high": F.log(F.lit(max_copies))}
    state = sources.drop("weight").withColumns({"tilt": initial_tilt, **bracket})
    prev_checkpoint = None
    for _ in range(0, MAX_NEWTON_STEPS, _STEPS_PER_TABLE):
        for _ in range(_STEPS_PER_TABLE):
            state = _newton_step(histogram, state.drop("solved"), max_copies)
        checkpoint = materialize(state, unsolved=F.count_if(~F.col("solved")))
        if prev_checkpoint:
            prev_checkpoint.discard()
        state = checkpoint.rows
        prev_checkpoint = checkpoint
        if not checkpoint.found["unsolved"]:
            return state.drop("low", "high", "solved")
    raise ArithmeticError(
        f"the mix was not balanced within {MAX_NEWTON_STEPS} Newton steps"
    )


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Aggregate the dual's gradient and diagonal Hessian, and update all tilts at once.

    The step uses the log of the word count, which is nearly linear in the tilt. It falls back to
    bisection if it would leave the interval that brackets the solution.
    """
    rate = _sampling_rate(max_copies)
    expected_words = F.col("n") * F.col("size") * rate
    totals_df = (
        lookup(histogram, state, ["source"], "inner")
        .groupBy(*state.columns)
        .agg(
            F.sum(expected_words).alias("words"),
            F.sum(F.when(rate < max_copies, expected_words * F.col("size"))).alias(
                "hessian"
            ),
        )
    )
    bracketed_df = totals_df.withColumns(
        {
            "solved": F.expr(
                f"abs(words - target) <= {TOLERANCE} * greatest(target, 1)"
            ),
            "low": F.expr("if(words < target, tilt, low)"),
            "high": F.expr("if(words > target, tilt, high)"),
            "step": F.expr(
                "tilt + try_divide(words * ln(try_divide(target, words)), hessian)"
            ),
        }
    )
    next_tilt_sql = (
        "if(solved, tilt, if(step > low AND step < high, step, (low + high) / 2))"
    )
    return bracketed_df.withColumn("tilt", F.expr(next_tilt_sql)).select(
        *state.columns, "solved"
    )


def _round_with_error_diffusion(rates_df: DataFrame) -> DataFrame:
    """Round rates to integer ``copies``, carrying the rounding error forward.

    Each batch of documents (``lot``) is processed independently, from longest to shortest.
    """
    hashed_df = rates_df.withColumn(
        "draw", F.xxhash64(F.col("row").cast("string"), "size")
    )
    batched_df = hashed_df.withColumn("lot", F.pmod("draw", "lots")).repartition(
        "source", "lot"
    )
    sorted_df = batched_df.sortWithinPartitions("source", "lot", F.desc("size"), "draw")
    sorted_df = sorted_df.drop("draw", "lots").withColumn(
        "copies", F.lit(None).cast("int")
    )

    def diffuse_error(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, residual = None, 0.0
        for batch in iter_with_memory_release(batches):
            copies = []
            columns = (
                batch[name].to_pylist() for name in ("source", "lot", "size", "rate")
            )
            for source, doc_batch_id, size, rate in zip(*columns):
                if (source, doc_batch_id) != current_key:
                    current_key = (source, doc_batch_id)
                    residual = 0.0
                int_part, frac_part = divmod(rate, 1)
                residual += frac_part * size
                round_up = frac_part > 0 and residual >= size / 2
                residual -= round_up * size
                copies.append(int(int_part) + round_up)
            yield batch.set_column(
                batch.num_columns - 1, "copies", pa.array(copies, pa.int32())
            )

    return sorted_df.mapInArrow(diffuse_error, sorted_df.schema)
