"""Sampling a corpus so that its sources, languages and topics get target weights.

Documents are summed up in cells of equal source, language and topic. Iterative
proportional fitting rakes the cells' token weights to one marginal after the
other until all of them fit. The ratio of a cell's raked weight to its tokens
says how likely its documents are sampled; where more tokens are wanted than
there are, all documents stay and carry a weight above one.

Everything is built from DataFrame functions. Only the cells, a few per source,
take part in the fitting, however many documents a source has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyflow.llm.scratch import written

MARGINALS = ("source", "lang", "topic")
#: The relative error at which a marginal fits, and by how much a round has to lower the
#: largest error for the next one to be worth it.
TOLERANCE = 1e-3
PROGRESS = 0.01
#: The power of its tokens by which a value without a target is weighted.
TEMPER = 0.5


def text_form(text: Column | str) -> Column:
    """A coarse topic from a text's form: ``table``, ``legal``, ``symbols`` or ``prose``."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return (
        F.when(text.contains(" | "), "table")
        .when(text.contains("icense") | text.contains("opyright"), "legal")
        .when(text.rlike(r"[%$#&*!]{3}\s"), "symbols")
        .otherwise("prose")
    )


def token_estimate(text: Column | str) -> Column:
    """About one token in four bytes, at least one per document."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1))


def _target(column: str, shares: Mapping[str, float]) -> Column:
    """A value's target share: the given one, or its part of what those leave over."""
    everything = Window.partitionBy(F.lit(0))
    own = F.sum("tokens").over(Window.partitionBy(column))
    cells = F.count("*").over(Window.partitionBy(column))
    given = F.lit(None).cast("double")
    for value, share in shares.items():
        given = F.when(F.col(column) == value, F.lit(float(share))).otherwise(given)
    part = F.when(given.isNull(), F.pow(own, F.lit(TEMPER)))
    rest = max(0.0, 1 - sum(shares.values()))
    return F.coalesce(given, rest * F.try_divide(part, F.sum(F.col(f"_{column}_part")).over(everything))), part / cells


def _with_targets(cells: DataFrame, targets: Mapping[str, Mapping[str, float]]) -> DataFrame:
    for column in MARGINALS:
        share, part = _target(column, targets.get(column, {}))
        cells = cells.withColumn(f"_{column}_part", part).withColumn(f"_{column}", share)
        # Shares of values without documents go to the others.
        values = F.count("*").over(Window.partitionBy(column))
        present = F.sum(F.col(f"_{column}") / F.col("_cells")).over(Window.partitionBy(F.lit(0)))
        cells = cells.withColumn("_cells", values).withColumn("_present", present)
        cells = cells.withColumn(f"_{column}", F.try_divide(f"_{column}", "_present"))
        cells = cells.drop(f"_{column}_part", "_cells", "_present")
    return cells


class MissedTargetsError(ValueError):
    """Target shares that cannot all hold for the documents there are."""


def raked_cells(cells: DataFrame, targets: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """``cells`` (marginals and ``tokens``) with ``share``, the cell's part of the mixture.

    Rounds go on until all marginals fit, or until they come no nearer. Marginals with
    targets are raked last, so those without give way. Raises ``MissedTargetsError``,
    which names them, if values still miss their targets then.
    """
    fitted = _with_targets(cells, targets).withColumn("share", F.col("tokens").cast("double"))
    fitted = written(fitted, "mixture")
    order = sorted(MARGINALS, key=lambda column: bool(targets.get(column)))
    before = None
    while True:
        for column in order:
            now = F.sum("share").over(Window.partitionBy(column))
            raked = F.try_divide(F.col("share") * F.col(f"_{column}"), F.col("_now"))
            fitted = fitted.withColumn("_now", now).withColumn("share", F.coalesce(raked, F.lit(0.0)))
        for column in order:
            got = F.sum("share").over(Window.partitionBy(column))
            fitted = fitted.withColumn(f"_error_{column}", F.abs(F.try_divide(got, f"_{column}") - 1))
        fitted = written(fitted.drop("_now"), "mixture")
        errors = [f"_error_{column}" for column in order]
        worst = fitted.agg(F.max(F.greatest(*errors))).first()[0]
        if worst is None or worst < TOLERANCE or (before is not None and worst > before * (1 - PROGRESS)):
            break
        before = worst
        fitted = fitted.drop(*errors)
    _check_targets(fitted, targets)
    return fitted.select(*MARGINALS, "tokens", "share")


def _check_targets(fitted: DataFrame, targets: Mapping[str, Mapping[str, float]]) -> None:
    missed = []
    for column, shares in targets.items():
        off = fitted.where(F.col(column).isin(*shares) & (F.col(f"_error_{column}") >= TOLERANCE))
        sums = off.groupBy(column).agg(F.max(f"_{column}").alias("target"), F.sum("share").alias("got"))
        missed += [f"{column} {r[0]!r} gets {r.got:.3f} instead of {r.target:.3f}" for r in sums.sort(column).collect()]
    if missed:
        raise MissedTargetsError("The targets can't all hold: " + "; ".join(missed))


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]],
    keep_share: float = 0.5,
    seed: int = 17,
) -> DataFrame:
    """The sampled rows of ``docs`` with ``topic``, ``tokens``, ``probability`` and ``weight``.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; a ``topic``
    column is used if there is one, or else the text's form. ``targets`` gives
    the share of tokens for values of ``source``, ``lang`` and ``topic``; values
    that it leaves out divide the rest by the root of their tokens. A value
    with no documents can't get its share, which the others then divide. Targets that
    contradict each other raise ``MissedTargetsError``.

    ``keep_share`` is the expected part of all tokens in the mixture, each
    token counting ``weight`` times. A row is drawn by its hashed ``doc_id``, or
    its text where that is null, so a rerun draws the same rows. Null sources,
    languages and topics count as empty strings. Input columns with the names
    of added ones, in any case, are replaced.
    """
    topic = F.col("topic") if "topic" in map(str.lower, docs.columns) else text_form("text")
    names = [c for c in docs.columns if c.lower() not in ("topic", "tokens", "probability", "weight")]
    key = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("source", "lang")}
    key["topic"] = F.coalesce(topic.cast("string"), F.lit(""))
    # The input's columns travel in one of their own, where no name can clash.
    rows = docs.select(
        F.struct(*names).alias("_row"),
        token_estimate("text").alias("tokens"),
        *[value.alias(f"_cell_{c}") for c, value in key.items()],
    )
    cells = rows.groupBy(*[F.col(f"_cell_{c}").alias(c) for c in MARGINALS]).agg(F.sum("tokens").alias("tokens"))
    cells = raked_cells(written(cells, "mixture-cells"), targets)
    everything = Window.partitionBy(F.lit(0))
    wanted = keep_share * F.sum("tokens").over(everything) * F.try_divide("share", F.sum("share").over(everything))
    rates = written(
        cells.select(*[F.col(c).alias(f"_cell_{c}") for c in MARGINALS], (wanted / F.col("tokens")).alias("_rate")),
        "mixture-rates",
    )
    draw = F.xxhash64(F.lit(seed), F.coalesce(F.col("_row.doc_id").cast("string"), F.col("_row.text")))
    draw = F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))
    return (
        rows.join(rates, [f"_cell_{c}" for c in MARGINALS])
        .where(draw < F.col("_rate"))
        .select(
            "_row.*",
            F.col("_cell_topic").alias("topic"),
            "tokens",
            F.least("_rate", F.lit(1.0)).alias("probability"),
            F.greatest("_rate", F.lit(1.0)).alias("weight"),
        )
    )
