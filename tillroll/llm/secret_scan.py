"""Find secrets: known forms by pattern, unknown ones by how random their characters are.

Two first-order character Markov models, one of random strings and one of ordinary words and
identifiers, are trained by counting character pairs. A long token whose mean log-likelihood
ratio favours the random model is reported as a secret.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import let, matches, outermost, running_before

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 12
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
BACK_OFF = 5
SPAN = "struct<start:bigint,end:bigint,kind:int>"

# Names as they stand in source code, so that a model exists without any corpus.
IDENTIFIERS = """get_user_name maxRetryCount is_valid_address connection_timeout_seconds parseRequestHeader
DEFAULT_BUFFER_SIZE customer-order-history load_configuration_file HttpServletRequest onButtonClicked
number_of_partitions createTemporaryView last_modified_time application-properties STATUS_NOT_FOUND
calculateTotalAmount background-color enable_feature_flag readFromInputStream validate_email_address""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each character pair, row by row over ALPHABET."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Mean log-likelihood ratio per pair of a token over ALPHABET; above 0 is more like random."""
        n = len(ALPHABET)
        table = F.split(F.lit(",".join(f"{x:.4f}" for x in self.ratios)), ",").cast("array<double>")
        codes = F.transform(F.sequence(F.lit(1), F.char_length(token)),
                            lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1))) - 1)
        return let(codes, lambda c: F.aggregate(
            F.sequence(F.lit(1), F.size(c) - 1), F.lit(0.0),
            lambda total, i: total + F.get(table, F.get(c, i - 1) * n + F.get(c, i))) / (F.size(c) - 1))


def labelled_samples(docs: DataFrame, *, n_random: int = 4000) -> DataFrame:
    """Training tokens with their number and label (is_random).

    Random strings are digests of the numbers below ``n_random``, as hex, base64 and upper-case
    text. Ordinary ones are all long words of the corpus, each counted, and fixed identifiers.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    strings = F.array(digest, base64, F.upper(F.regexp_replace(base64, "[+/]", "")))
    made = spark.range(n_random).select(F.explode(strings).alias("token"), F.lit(1).cast("long").alias("n"), F.lit(True).alias("is_random"))
    known = spark.createDataFrame([(x, 5, False) for x in IDENTIFIERS], "token string, n long, is_random boolean")
    long_words = docs.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_]{12,}"), F.lit(0))).alias("token"))
    return made.unionByName(known).unionByName(
        long_words.groupBy("token").agg(F.count("*").alias("n")).withColumn("is_random", F.lit(False)))


def train_randomness(samples: DataFrame) -> RandomnessModel:
    """Count character pairs of labelled tokens (token, n, is_random) and compare the two models.

    Only the counts reach the driver: two per pair of ALPHABET characters at most. Rare
    transitions fall back on how often their second character occurs at all.
    """
    pairs = samples.select("n", "is_random", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length("token") - 1, F.lit(1))),
        lambda i: F.substring(F.col("token"), i, F.lit(2)))).alias("pair"))
    counts = {(r.pair, r.is_random): r.n for r in pairs.where(F.length("pair") == 2).groupBy("pair", "is_random").agg(
        F.sum("n").alias("n")).collect()}

    def chances(kind: bool) -> list[list[float]]:
        ends = [sum(counts.get((first + c, kind), 0) for first in ALPHABET) + 0.5 for c in ALPHABET]
        rows = [[counts.get((first + c, kind), 0) + BACK_OFF * end / sum(ends) for c, end in zip(ALPHABET, ends, strict=True)]
                for first in ALPHABET]
        return [[x / sum(row) for x in row] for row in rows]

    return RandomnessModel(tuple(math.log(a / b) for rows in zip(chances(True), chances(False), strict=True)
                                 for a, b in zip(*rows, strict=True)))


def secret_spans(text: Column, model: RandomnessModel, *, least_ratio: float = 1.0) -> Column:
    """Secrets of a text as ``array<struct<start, end, kind>>`` by start, then kind (its place in KINDS).

    Positions count code points. Null texts have none. Random tokens that known forms
    cover whole are left to them.
    """

    def spans(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind"))).cast(f"array<{SPAN}>")

    none = F.array().cast(f"array<{SPAN}>")
    assigned = F.filter(matches(text, F.lit(ASSIGN), 2), lambda m: F.char_length(m["value"]) >= ASSIGN_LEAST)
    known = F.concat(
        F.when(text.rlike(ASSIGN[:-2] + f"{{{ASSIGN_LEAST},}})"), spans(assigned, 0)).otherwise(none),
        F.when(text.rlike(ACCESS), spans(matches(text, F.lit(ACCESS)), 1)).otherwise(none),
        F.when(text.rlike(HEX), spans(matches(text, F.lit(HEX)), 2)).otherwise(none))
    random = F.filter(matches(text, F.lit(TOKEN)), lambda m: model.score(m["value"]) > least_ratio)

    def uncovered(spans_of: Column, taken: Column) -> Column:
        ends = let(outermost(taken), lambda t: F.transform(t, lambda x: F.struct(x["start"], x["end"])))
        return let(ends, lambda e: F.filter(spans_of, lambda x: x["end"] > F.aggregate(
            e, x["start"], lambda upto, y: F.when(y["start"] <= upto, F.greatest(upto, y["end"])).otherwise(upto))))

    return let(known, lambda k: F.array_sort(F.concat(k, F.when(
        text.rlike(TOKEN), uncovered(spans(random, 3), k)).otherwise(none)), lambda a, b: F.when(
            a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(a["kind"] - b["kind"]).cast("int")))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping secrets give one mark each."""

    def rebuilt(s: Column) -> Column:
        reach = running_before(F.transform(s, lambda x: x["end"]), 0, F.greatest)
        pieces = F.zip_with(s, reach, lambda x, before: F.concat(
            F.substring(text, (before + 1).cast("int"), F.greatest(x["start"] - before, F.lit(0)).cast("int")), F.lit(mark)))
        tail = F.substring(text, (F.array_max(F.transform(s, lambda x: x["end"])) + 1).cast("int"), F.char_length(text))
        return F.concat(F.array_join(pieces, ""), tail)

    return let(spans, lambda found: F.when(F.size(found) > 0, let(outermost(found), rebuilt)).otherwise(text))


def train_on_corpus(spark: SparkSession, docs: DataFrame) -> RandomnessModel:
    """The model for a corpus: trained on its own long words against generated random strings."""
    return train_randomness(labelled_samples(docs.select("text")))
