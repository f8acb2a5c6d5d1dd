"""Personal data: candidate spans judged by gradient-boosted trees, and their redaction.

Broad patterns propose everything that could be an address or a number of a
person, well-formed or not. Spans in strict formats with valid parts and check
digits are certain. The remaining candidates are addresses written with
brackets, phone numbers without a country code and mistyped card numbers, but
also dates, amounts and serial numbers, and nothing says which is which. So the
trees learn from a bounded sample of certain spans rewritten into those loose
forms, against numbers and names made to be none of them, and then judge the
candidates. The score from which on a candidate is accepted is set for each form
on texts that the trees have not seen.

Fitted trees are few and small, so they are applied as SQL expressions where a
text is read: no span has to find its way back to its text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.spans import CONTEXT, find_spans, labelled, let, overlaps, replace_matches
from wellspring.session import ScratchTables

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATES = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"
              r"|(?<![A-Za-z0-9+(])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+")
HINTS = r"(?i)(?:phone|tel|call|mobile|fax|mail|contact|write|card|visa|account|address|ip|from)\W*$"
#: Texts, chosen by their hash, and certain spans of each kind in them that the trees learn from at most; and the share
#: of rewritten ones among the examples accepted on unseen texts.
TRAINING_TEXTS = 30_000
TRAINING_SPANS = 1000
PRECISION = 0.98
KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit of a number fits."""
    def weigh(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != "")
    weighed = F.transform(digits, weigh)
    return (F.size(digits) > 0) & (F.aggregate(weighed, F.lit(0), lambda total, x: total + x) % 10 == 0)


def _small_parts(address: Column) -> Column:
    """Whether every part of a dotted address is at most 255."""
    bare = lambda p: F.ltrim(p, F.lit("0"))
    return F.forall(F.split(address, r"\."), lambda p: (F.length(bare(p)) <= 3)
                    & (F.coalesce(bare(p).try_cast("int"), F.lit(0)) <= 255))


#: Pattern and check of the strict formats, by kind.
STRICT = {
    "email": (EMAIL, lambda value: F.lit(True)),
    "ip": (IP, _small_parts),
    "card": (CARD, lambda value: F.length(_digits(value)).between(16, 19) & _luhn(value)),
    "phone": (PHONE, lambda value: F.length(_digits(value)).between(8, 15)),
}


def _certain(text: Column) -> dict[str, Column]:
    """Spans in strict formats, by kind."""
    return {kind: F.filter(find_spans(text, pattern), lambda s: fits(s["value"])) for kind, (pattern, fits) in STRICT.items()}


def _features(value: Column, before: Column) -> dict[str, Column]:
    """Format and context of a span as numbers."""
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    return {"size": F.length(value).cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"),
            "breaks": count(r"[\x20().-]+"), "dots": count(r"\."), "hosts": count(r"(?:@|[\[(]at[\])]\x20?)[A-Za-z0-9-]+\."),
            "long_runs": count(r"[0-9]{5,}"), "groups": count(r"(?<![0-9])[0-9]{3,4}(?![0-9])"),
            "first": F.coalesce(F.regexp_extract(value, "[0-9]", 0).try_cast("double"), F.lit(-1.0)),
            "hint": before.rlike(HINTS).cast("double"), "number_before": before.rlike(r"[0-9]\W*$").cast("double")}


def _form(features: Column) -> Column:
    """What a candidate may be a loose case of."""
    return F.when(features["letters"] > 0, "email").when(features["digits"] >= 16, "card").otherwise("phone")


def _examples(found: DataFrame) -> DataFrame:
    """(row, label, span) made from certain spans: loose forms of them (1) and what only resembles these (0).

    The former keep what stands before the span, the latter get words from elsewhere in the text.
    """
    value, digits = F.col("certain.value"), F.length(_digits(F.col("certain.value")))
    chance = lambda salt, n: F.pmod(F.xxhash64("row", "certain.start", F.lit(salt)), F.lit(n))
    any_digits = F.translate(F.sha2(F.concat_ws(" ", "row", "certain.start").cast("binary"), 256), "abcdef", "271828")
    national = F.regexp_replace(value, r"^\+(?:[0-9]{1,3}[\x20.-]+|[0-9]{2})", "")
    mistyped = F.concat(F.left(value, F.length(value) - 1),
                        F.pmod(F.right(value, F.lit(1)).cast("int") + 1 + chance("typo", 9), F.lit(10)).cast("string"))
    numbers = [F.date_format(F.date_add(F.lit("1950-01-01").cast("date"), chance("day", 36500).cast("int")), "yyyy-MM-dd"),
               F.translate(F.format_number(1_000_000 + chance("amount", 10 ** 10), 0), ",", "."),
               F.left(any_digits, digits), F.left(any_digits, digits + 16),
               F.regexp_replace(F.left(any_digits, 8 + 2 * chance("list", 5).cast("int")), "(..)(?=.)", "$1 ")]
    made = {"email": ([F.regexp_replace(value, "@", at) for at in (" [at] ", "(at)")],
                      [F.regexp_replace(value, r"@([A-Za-z0-9-]+).*", f"{at}$1") for at in ("@", " [at] ")]),
            "phone": ([national, F.concat(F.lit("0"), F.regexp_replace(national, r"^[^0-9]+|(?<=[0-9])\)", ""))], numbers),
            "card": ([mistyped], numbers)}

    def example(label: int, before: str, text: Column) -> Column:
        return F.struct(F.lit(float(label)).alias("label"),
                        F.struct(text.alias("value"), F.col(before).alias("before")).alias("span"))

    parts = []
    for kind, (loose, other) in made.items():
        spans = found.select("row", "elsewhere", F.explode(kind).alias("certain")) \
                     .orderBy(F.xxhash64("row", "certain.start"), "row", "certain.start").limit(TRAINING_SPANS)
        examples = [example(1, "certain.before", x) for x in loose] + [example(0, "elsewhere", x) for x in other]
        parts.append(spans.select("row", F.explode(F.array(*examples)).alias("e")).select("row", "e.label", "e.span"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("span.value").rlike(f"^(?:{CANDIDATES})$"))


def _tree(node, names: list[str]) -> float | tuple:
    """A fitted tree's node as (feature, greatest value on the left, left, right), a leaf as its prediction."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return names[split.featureIndex()], split.threshold(), _tree(node.leftChild(), names), _tree(node.rightChild(), names)


def _response(tree: float | tuple, features: Column) -> Column:
    """A tree's prediction as an expression over a struct of features."""
    if not isinstance(tree, tuple):
        return F.lit(tree)
    name, greatest, left, right = tree
    return F.when(features[name] <= greatest, _response(left, features)).otherwise(_response(right, features))


@dataclass(frozen=True)
class LooseForms:
    """Fitted trees with their weights, and the least accepted score of each form; none accepts nothing."""

    trees: tuple[tuple[float, float | tuple], ...] = ()
    least: tuple[tuple[str, float], ...] = ()

    def score(self, features: Column) -> Column:
        return sum((F.lit(weight) * _response(tree, features) for weight, tree in self.trees), F.lit(0.0))

    def accepts(self, value: Column, before: Column) -> Column:
        """Whether a candidate, with the characters before it, is taken for personal data."""
        if not self.least:
            return F.lit(False)
        limits = F.create_map(*[F.lit(x) for item in self.least for x in item])
        features = F.struct(*[f.alias(name) for name, f in _features(value, before).items()])
        return let(features, lambda f: F.coalesce(self.score(f) >= F.try_element_at(limits, _form(f)), F.lit(False)))


def learn_loose_forms(docs: DataFrame) -> LooseForms:
    """Learn to judge candidates from the certain spans in at most about ``TRAINING_TEXTS`` texts of ``docs(text)``.

    Texts, spans and their rewritten forms are chosen by hashes of the text alone,
    so the same corpus gives the same trees however it is stored.
    """
    tables, text = ScratchTables(docs.sparkSession), F.coalesce(F.col("text").cast("string"), F.lit(""))
    chance = lambda salt: F.pmod(F.xxhash64(text, F.lit(salt)), F.lit(1_000_000)) / 1_000_000
    found = docs.where(chance("text") < TRAINING_TEXTS / max(1, docs.count())) \
                .select(F.xxhash64(text).alias("row"), *[spans.alias(kind) for kind, spans in _certain(text).items()],
                        F.substring(text, (F.length(text) * chance("place")).cast("int") + 1, F.lit(CONTEXT)).alias("elsewhere"))
    found = tables.write(found.where(F.size(F.concat(*KINDS)) > 0).dropDuplicates(["row"]), "certain-spans")
    features = _features(F.col("span.value"), F.col("span.before"))
    sample = _examples(found).select("row", "label", F.struct(*[f.alias(name) for name, f in features.items()]).alias("f"))
    sample = tables.write(sample.coalesce(1).sortWithinPartitions("row", "label", "f"), "examples")
    unseen, names = F.pmod(F.col("row"), F.lit(4)) == 0, list(features)
    training = VectorAssembler(inputCols=names, outputCol="features").transform(sample.where(~unseen).select("label", "f.*"))
    forms = LooseForms()
    if training.select("label").distinct().count() == 2:
        model = GBTClassifier(maxIter=10, maxDepth=4, seed=11, cacheNodeIds=False).fit(training)
        trees = LooseForms(tuple((weight, _tree(tree._call_java("rootNode"), names))
                                 for weight, tree in zip(model.treeWeights, model.trees)))
        tested = sample.where(unseen).select(_form(F.col("f")).alias("form"), trees.score(F.col("f")).alias("score"), "label")
        forms = LooseForms(trees.trees, _least_scores(tested.orderBy(F.desc("score")).collect()))
    tables.remove()
    return forms


def _least_scores(tested: list) -> tuple[tuple[str, float], ...]:
    """For each form the least score from which on enough of the tested examples, highest first, are rewritten ones."""
    least = {}
    for form in sorted({r["form"] for r in tested}):
        own, right = [r for r in tested if r["form"] == form], 0
        for n, r in enumerate(own, 1):
            right += r["label"]
            if right / n >= PRECISION and (n == len(own) or own[n]["score"] < r["score"]):
                least[form] = r["score"]
    return tuple(least.items())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every row of ``docs(doc_id, text)``.

    Returns doc_id and the span lists email, ip, card (16 to 19 digits with a
    valid check digit), phone (international, 8 to 15 digits), all in strict
    formats, and likely (candidates that the trees accept and that touch none of
    the former). A null text counts as empty and has none. Rows that repeat a
    doc_id or have none are scanned like all others.
    """
    forms = learn_loose_forms(docs)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[spans.alias(kind) for kind, spans in _certain(text).items()],
                        F.filter(find_spans(text, CANDIDATES), lambda s: forms.accepts(s["value"], s["before"])).alias("likely"))
    known = F.concat(*KINDS)
    return found.withColumn("likely", F.filter("likely", lambda s: ~overlaps(s, known)))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal datum in ``text`` replaced by its kind in brackets.

    Strict formats go first, longer ones before those they may hold, then what the
    trees accept of the rest. All columns stay; texts without personal data, nulls
    among them, stay as they are. Rows that repeat a doc_id or have none are
    redacted like all others.
    """
    forms = learn_loose_forms(docs)
    text = F.col("text").cast("string")
    for kind in ("email", "card", "phone", "ip"):
        pattern, fits = STRICT[kind]
        text = let(text, lambda t: replace_matches(t, pattern, lambda value, before: fits(value), f"[{kind.upper()}]"))
    text = let(text, lambda t: replace_matches(
        t, CANDIDATES, lambda value, gap: forms.accepts(value, F.right(gap, F.lit(CONTEXT))), "[LIKELY]"))
    return docs.withColumn("text", text)


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document, and a digest of those in strict formats."""
    found = find_personal_data(spark.read.parquet(f"{table_dir}/documents.parquet"))
    names = F.concat(*[labelled(kind, F.col(kind)) for kind in KINDS])
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join(F.concat(names, labelled("likely", F.col("likely"))), ",").alias("spans"))
