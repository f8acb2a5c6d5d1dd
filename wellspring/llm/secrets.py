"""Secret scan: known formats, and other strings that pass for random data.

Candidates are long runs of characters whose classes suggest hexadecimal,
base32 or base64 encoding. A battery of tests asks whether their characters are
spread evenly over that alphabet (chi-squared), change between its halves as
often as chance has it (runs), and are independent of the one before (serial
correlation). Ordinary names and numbers can look even by chance when they are
short. So each candidate also gets the probability that ordinary text of its
length repeats characters as rarely, and within each class of lengths the
Benjamini-Hochberg rule over all documents bounds the share of false findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.spans import by_start, find_spans, overlaps
from wellspring.session import write_scratch

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
FALSE_SHARE = 0.01
#: Greatest deviation that a random string may show in each test, in standard deviations.
DEVIATION = 3.3
#: How often two characters of ordinary text are the same, by the size of the alphabet: letters and digits, digits.
REPEATS = {16: 0.1, 32: 0.065, 64: 0.05}
ALPHABETS = {16: "0123456789abcdef", 32: "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             64: "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"}


def _alphabet(value: Column) -> Column:
    """Size of the alphabet that a run's characters suggest; null for words, names and plain numbers."""
    return F.when(value.rlike("^[0-9]*[A-Fa-f][0-9A-Fa-f]*$") & value.rlike("[0-9]"), 16) \
            .when(value.rlike("^[A-Z2-7]+$") & value.rlike("[2-7]"), 32) \
            .when(value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]"), 64)


def _scores(candidates: DataFrame) -> DataFrame:
    """Add ``random`` (all tests passed) and ``p`` (how likely ordinary text is as even) to ``value`` and ``size``."""
    letters = F.split(F.translate("value", "-_", "+/"), "")
    places = F.when(F.col("size") == 16, F.transform(letters, lambda c: F.instr(F.lit(ALPHABETS[16]), F.lower(c)) - 1)) \
              .when(F.col("size") == 32, F.transform(letters, lambda c: F.instr(F.lit(ALPHABETS[32]), c) - 1)) \
              .otherwise(F.transform(letters, lambda c: F.instr(F.lit(ALPHABETS[64]), c) - 1))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    n, size = F.col("n"), F.col("size")
    df = candidates.withColumn("codes", places).withColumn("n", F.size("codes").cast("double"))
    counts = F.transform(F.array_distinct("codes"), lambda c: F.size(F.filter("codes", lambda x: x == c)).cast("double"))
    df = df.withColumn("squares", total(F.transform(counts, lambda c: c * c))) \
           .withColumn("mean", total(F.transform("codes", lambda c: c.cast("double"))) / n) \
           .withColumn("high", F.size(F.filter("codes", lambda c: c >= size / 2)).cast("double")) \
           .withColumn("pairs", F.arrays_zip(F.slice("codes", F.lit(1), F.size("codes") - 1).alias("x"),
                                             F.slice("codes", F.lit(2), F.size("codes") - 1).alias("y")))
    chi = (size * F.col("squares") / n - n - (size - 1)) / F.sqrt(2.0 * (size - 1))
    changes = F.size(F.filter("pairs", lambda p: (p["x"] >= size / 2) != (p["y"] >= size / 2))).cast("double")
    expected = 2 * F.col("high") * (n - F.col("high")) / n
    runs = (changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))
    spread = total(F.transform("codes", lambda c: F.pow(c - F.col("mean"), 2)))
    serial = total(F.transform("pairs", lambda p: (p["x"] - F.col("mean")) * (p["y"] - F.col("mean")))) \
        / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)
    usual = F.when(size == 16, REPEATS[16]).when(size == 32, REPEATS[32]).otherwise(REPEATS[64])
    repeats = (F.col("squares") - n) / (n * (n - 1))
    below = F.greatest((usual - repeats) / F.sqrt(2 * usual * (1 - usual) / (n * (n - 1))), F.lit(0.0))
    return df.withColumn("random", (chi <= DEVIATION) & (F.abs(runs) <= DEVIATION) & (F.abs(serial) <= DEVIATION)) \
             .withColumn("p", 0.5 * F.exp(-0.717 * below - 0.416 * below * below))


def _length_class(n: Column) -> Column:
    """Classes of lengths from 20 on, each half as long again as the one before, and one for 230 or more."""
    return F.least(F.floor(F.log(1.5, n / 20)), F.lit(6)).cast("int")


def _limits(scored: DataFrame) -> dict[int, float]:
    """Greatest accepted probability for each class of lengths, by counts on a fixed grid of probabilities."""
    grid = F.least(F.floor(-20 * F.log10(F.greatest("p", F.lit(1e-12)))), F.lit(240)).cast("int")
    counts = scored.groupBy(_length_class(F.col("n")).alias("class"), grid.alias("step")) \
                   .agg(F.count("*").alias("tested"), F.sum(F.col("random").cast("int")).alias("found")).collect()
    limits = {}
    for length_class in {r["class"] for r in counts}:
        own = sorted((r for r in counts if r["class"] == length_class), key=lambda r: -r["step"])
        tested, found = sum(r["tested"] for r in own), 0
        for r in own:
            found += r["found"]
            greatest = 10 ** (-r["step"] / 20)
            if greatest * tested <= FALSE_SHARE * found:
                limits[length_class] = greatest
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every row of ``docs(doc_id, text)``.

    Returns doc_id and the span lists assign (a password, token or key with a
    value of 12 or more characters), access (access key ids of 18 or more), hex
    (16 or more hexadecimal digits) and random (other strings that pass for
    random data and touch none of the former). A null text counts as empty and
    has none. Rows that repeat a doc_id or have none are scanned like all others.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = F.filter(find_spans(text, ASSIGNMENT), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 12)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                        named.alias("assign"), find_spans(text, ACCESS_KEY).alias("access"),
                        find_spans(text, HEX_RUN).alias("hex"),
                        F.filter(find_spans(text, CANDIDATE), lambda s: _alphabet(s["value"]).isNotNull()).alias("others"))
    known = F.concat("assign", "access", "hex")
    found = write_scratch(found.withColumn("others", F.filter("others", lambda s: ~overlaps(s, known))), "secrets")
    candidates = found.select("row", F.explode("others").alias("span")) \
                      .select("row", "span", F.col("span.value").alias("value"), _alphabet(F.col("span.value")).alias("size"))
    scored = write_scratch(_scores(candidates).select("row", "span", "n", "random", "p"), "random-strings")
    limits = _limits(scored)
    limit = F.lit(-1.0)
    for length_class, greatest in limits.items():
        limit = F.when(_length_class(F.col("n")) == length_class, greatest).otherwise(limit)
    random = scored.where(F.col("random") & (F.col("p") <= limit)).groupBy("row") \
                   .agg(F.array_sort(F.collect_list("span")).alias("random"))
    return found.join(random, "row", "left").select(
        "doc_id", "assign", "access", "hex",
        F.coalesce("random", F.array().cast(found.schema["others"].dataType)).alias("random"))


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numbers and places of secrets in every document, and a digest of those in known formats."""
    found = find_secrets(spark.read.parquet(f"{table_dir}/documents.parquet"))
    base = {kind: F.col(kind) for kind in ("assign", "access", "hex")}
    return found.select("doc_id", *[F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in base.items()],
                        F.sha2(by_start(base).cast("binary"), 256).alias("base_sha256"),
                        by_start(base | {"random": F.col("random")}).alias("spans"))
