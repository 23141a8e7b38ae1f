"""Quality rules whose cutoffs are chosen with a guarantee on good documents.

Each rule rejects documents on which one measure of the text is too high.  The
cutoffs come from labelled documents, separately in each stratum.  One half of
the good ones shows how strict each rule may be; the other half decides with
exact binomial tests how far all rules together are relaxed from there, so that
they reject at most ``max_false_rejection`` of the good documents between them.

The tests go from the loosest cutoffs to the strictest and end at the first that
fails, which needs no correction for their number; the error level is divided
among the strata.  The guarantee thus holds for the verdict, in all strata at
once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmetrics.session import shared_dir

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_FALSE_REJECTION = 0.01
ERROR_LEVEL = 0.05
# Cutoffs tried for each measure, strictest first.
CUTOFFS = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.4, 0.8, 1.6],
    "duplicate_line_share": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8],
    "repeated_word_share": [0.01, 0.02, 0.05, 0.1, 0.15],
    "characters_per_word": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0],
}
# Strata by number of words: short texts have noisier measures.
STRATUM_WORDS = [100, 1000]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measure(text: bytes | None) -> tuple[int, ...]:
    """``COUNTS`` of one UTF-8 text; words are separated by ASCII white space.

    ``n_lines`` and ``n_dup_lines`` count lines that hold a word, and those of
    them equal to an earlier line; ``n_repeat_words`` counts the words inside
    windows of five words that occur more than once in the text.
    """
    text = text or b""
    words = text.split()
    lines = Counter(line for line in text.split(b"\n") if line.strip())
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    repeat_words = 0
    if len(set(windows)) < len(windows):
        often, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if often[window] > 1:
                repeat_words += at + WINDOW_WORDS - max(at, covered)
                covered = at + WINDOW_WORDS
    n_lines = sum(lines.values())
    return (len(words), len(b"".join(words).decode()), sum(map(text.count, (SYMBOLS[i:i + 1] for i in range(8)))),
            n_lines, n_lines - len(lines), repeat_words)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``COUNTS`` of every whole text; a null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t.as_py()) for t in batch.column(2)]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["doc_id", "text_hash", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, text_hash long, " + ", ".join(f"{c} long" for c in COUNTS))


def _measures() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "duplicate_line_share": F.col("n_dup_lines") / lines,
            "repeated_word_share": F.col("n_repeat_words") / words, "characters_per_word": F.col("word_chars") / words}


def _stratum() -> Column:
    return sum(((F.col("n_words") >= n).cast("int") for n in STRATUM_WORDS), F.lit(0))


def binomial_tail(rejected: int, good: int, share: float) -> float:
    """Chance of at most ``rejected`` among ``good`` draws that are each rejected with chance ``share``."""
    logs = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
            + k * math.log(share) + (good - k) * math.log1p(-share) for k in range(rejected + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def strictest_safe(rejected: list[int], good: int, max_false_rejection: float, error_level: float) -> int | None:
    """The last of the choices, from loosest to strictest, up to which every test passes; none if the first fails.

    ``rejected`` says how many of ``good`` documents each choice rejects.
    """
    safe = None
    for choice, count in enumerate(rejected):
        # Beyond the allowed share the test cannot pass, and its sum would be long.
        if count > max_false_rejection * good or binomial_tail(count, good, max_false_rejection) > error_level:
            break
        safe = choice
    return safe


def choose_cutoffs(labelled: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                   error_level: float = ERROR_LEVEL) -> dict[tuple[int, str], float]:
    """The cutoff of each ``(stratum, rule)``; strata in which no choice is safe are absent.

    ``labelled`` has the counts of good documents, each different text once.
    Only their number above the cutoffs is collected: one row per stratum.
    """
    measures, strata = _measures(), len(STRATUM_WORDS) + 1
    rows, tests = labelled.withColumn("stratum", _stratum()), F.pmod("text_hash", F.lit(2)) == 1
    over = {(rule, cut): F.sum((value > cut).cast("long")).alias(f"{rule}_{i}")
            for rule, value in measures.items() for i, cut in enumerate(CUTOFFS[rule])}
    # The strictest cutoffs at which no rule takes more than its part of what may be rejected.
    start: dict[int, dict[str, int]] = {}
    for row in rows.where(~tests).groupBy("stratum").agg(F.count(F.lit(1)).alias("good"), *over.values()).collect():
        for (rule, cut), rejected in zip(over, row[2:]):
            if rejected <= max_false_rejection / len(measures) * row["good"]:
                start.setdefault(row["stratum"], {}).setdefault(rule, CUTOFFS[rule].index(cut))
    steps = range(max(map(len, CUTOFFS.values())) - 1, -1, -1)
    choices = {(stratum, step): {rule: CUTOFFS[rule][min(first + step, len(CUTOFFS[rule]) - 1)] for rule, first in own.items()}
               for stratum, own in start.items() for step in steps}
    if not choices:
        return {}

    def rejected(step: int) -> Column:
        return F.sum(sum((((F.col("stratum") == stratum) & (measures[rule] > cut)).cast("int") for (stratum, own), cuts in
                          choices.items() if own == step for rule, cut in cuts.items()), F.lit(0)).cast("boolean").cast("long"))

    chosen: dict[tuple[int, str], float] = {}
    for row in rows.where(tests).groupBy("stratum").agg(F.count(F.lit(1)), *map(rejected, steps)).collect():
        safe = strictest_safe(list(row[2:]), row[1], max_false_rejection, error_level / strata)
        if safe is not None:
            chosen |= {(row[0], rule): cut for rule, cut in choices.get((row[0], steps[safe]), {}).items()}
    return chosen


def judge(counts: DataFrame, cutoffs: dict[tuple[int, str], float]) -> DataFrame:
    """``counts`` with ``base_failed`` (too short or too repetitive) and ``kept``."""
    base_failed = (F.col("n_words") < MIN_WORDS) | \
        (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measures, rejected = _measures(), F.lit(False)
    for (stratum, rule), cut in cutoffs.items():
        rejected = rejected | ((_stratum() == stratum) & (measures[rule] > cut))
    return counts.withColumns({"base_failed": base_failed, "kept": ~base_failed & ~rejected})


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of every document with ``base_failed`` and ``kept``.

    ``labels(doc_id, quality)`` says which documents are good (1).  Without good
    documents no rule has a cutoff, and only the fixed rules reject.  Repeated
    rows stay repeated; a null text fails as too short.
    """
    shared_dir(docs.sparkSession)
    # Texts are read once and never shuffled: the labels meet the counts.
    counts = text_counts(docs).checkpoint()
    good = labels.where("quality = 1").select("doc_id").distinct()
    # Copies of a text are one trial, not many.
    known = counts.join(good, "doc_id", "left_semi").dropDuplicates(["text_hash"])
    return judge(counts.drop("text_hash"), choose_cutoffs(known))
