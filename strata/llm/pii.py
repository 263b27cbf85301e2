"""Personal data in documents: fixed patterns, and a classifier trained by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers follow exact
rules and are always reported.  Other suspicious strings (long numbers and
random-looking tokens, such as account numbers and access keys) have no rule
that decides.  Several labelers vote on every candidate: a pattern for known
forms, gazetteers of telling words before it, and its context.  Expectation
maximisation over the table of votes estimates how reliable each labeler is
and how likely each candidate is sensitive; a logistic regression trained on
those chances makes the final decision from the candidate's own form as well.

Everything runs as DataFrame expressions.  What reaches the driver is one row
of estimates per round; the model is fitted on counts of distinct votes and forms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import read_table
from strata.sources.workspace import stored

# Possessive repeats never step back, so long runs of one kind of character take linear time.
# A match starts at the beginning of such a run or where the last match ended (\G).
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+",
}
BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "number", "secret")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Words before a string that make it sensitive, and words that make it harmless.
SENSITIVE_CUES = ("account", "api", "auth", "card", "iban", "key", "password", "passport", "secret", "ssn", "token")
HARMLESS_CUES = ("article", "commit", "figure", "isbn", "issn", "order", "page", "version", "volume")

LABELERS = ("known_form", "gazetteer", "context", "spread")
FORMS = ("is_secret", "has_upper", "has_digit", "has_lower", "long")
ROUNDS = 12


def _matches(text: Column, pieces: Column, found: Column) -> Column:
    # The text before each match is needed for its place and its context.
    return F.transform(found, lambda value, i: F.struct(
        F.length(F.get(pieces, i)).alias("gap"), F.right(F.get(pieces, i), F.lit(24)).alias("before"),
        value.alias("value")))


def _candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` and an array of matches for each pattern."""
    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"),
                       F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{k}_found")
                              for k, p in PATTERNS.items()])
    rows = rows.select("*", *[F.when(F.size(f"{k}_found") > 0, F.split("text", p, -1)).alias(f"{k}_pieces")
                              for k, p in PATTERNS.items()])
    return stored(rows.select("doc_id", "row", *[
        _matches(F.col("text"), F.col(f"{k}_pieces"), F.col(f"{k}_found")).alias(k) for k in PATTERNS]), "pii-matches")


def _votes() -> dict[str, Column]:
    """1: sensitive, -1: harmless, 0: no opinion."""
    value, before = F.col("value"), F.lower("before")
    cue = lambda words: before.rlike(rf"\b({'|'.join(words)})s?\b")
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    characters = F.size(F.array_distinct(F.split(value, "")))
    return {
        "known_form": vote(value.rlike("^(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk[-_].{16,}|([0-9a-f]{32}){1,2}|[0-9a-f]{40})$"),
                           ~value.rlike("[0-9]")),
        "gazetteer": vote(cue(SENSITIVE_CUES), cue(HARMLESS_CUES)),
        "context": vote(before.rlike(r"[=:]\s*[\"']?$"), before.rlike(r"[A-Za-z0-9/_.-]$")),
        "spread": vote((characters >= 10) & value.rlike("[0-9]"), characters <= 5),
    }


def _spans(matched: DataFrame) -> DataFrame:
    """One row per candidate, with its kind, code-point range, votes and form."""
    each = matched.select("row", F.explode(F.array(*[F.struct(F.lit(k).alias("pattern"), F.col(k).alias("found"))
                                                     for k in PATTERNS])).alias("p"))
    each = each.select("row", "p.pattern", F.posexplode("p.found").alias("i", "m")).select("row", "pattern", "i", "m.*")
    so_far = Window.partitionBy("row", "pattern").orderBy("i")
    stop = F.sum(F.col("gap") + F.length("value")).over(so_far)
    digits = F.regexp_replace("value", "[^0-9]", "")
    n, pattern = F.length(digits), F.col("pattern")
    card = (pattern == "card") & n.between(13, 19)
    kind = (F.when(pattern == "email", "email")
            .when((pattern == "ip") & F.col("value").rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"), "ip")
            .when(card & F.call_function("luhn_check", digits), "card")
            .when((pattern == "phone") & n.between(9, 15), "phone")
            .when(card, "number")
            .when((pattern == "secret") & F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]"), "secret"))
    spans = each.select("row", kind.alias("kind"), (stop - F.length("value")).alias("start"), stop.alias("stop"),
                        "value", "before").where("kind IS NOT NULL")
    forms = {
        "is_secret": F.col("kind") == "secret", "has_upper": F.col("value").rlike("[A-Z]"),
        "has_digit": F.col("value").rlike("[0-9]"), "has_lower": F.col("value").rlike("[a-z]"),
        "long": F.length("value") >= 32}
    return stored(spans.select("row", "kind", "start", "stop", *[v.alias(k) for k, v in _votes().items()],
                               *[c.cast("int").alias(k) for k, c in forms.items()]), "pii-spans")


def sensitivity(votes: DataFrame, rounds: int = ROUNDS) -> Column:
    """Chance that a candidate is sensitive, given its votes, by expectation maximisation.

    ``votes`` has one column per labeler and a count ``n``, one row per
    distinct combination of votes.  Each labeler has one reliability: how often
    an opinion of its is right.  Without candidates every chance is the prior.
    """
    prior, right = 0.5, dict.fromkeys(LABELERS, 0.75)
    for turn in range(rounds + 1):
        odds = F.log(F.lit(prior / (1 - prior)))
        for name in LABELERS:
            odds += F.col(name) * F.log(F.lit(right[name] / (1 - right[name])))
        chance = 1 / (1 + F.exp(-odds))
        if turn == rounds:
            return chance
        agrees = {name: F.when(F.col(name) > 0, chance).when(F.col(name) < 0, 1 - chance) for name in LABELERS}
        # One imagined vote of each kind keeps every estimate between 0 and 1.
        smooth = lambda part, of: (F.coalesce(F.sum(part * F.col("n")), F.lit(0)) + 1) / (
            F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0)) + 2)
        row = votes.agg(smooth(chance, F.lit(True)).alias("prior"),
                        *[smooth(agrees[name], F.col(name) != 0).alias(name) for name in LABELERS]).head()
        prior, right = row["prior"], {name: row[name] for name in LABELERS}
    raise AssertionError


def _sensitive(spans: DataFrame) -> DataFrame:
    """The candidates of ``spans`` that the final classifier accepts."""
    open_spans = spans.where(~F.col("kind").isin(*BASE))
    counts = stored(open_spans.groupBy(*LABELERS, *FORMS).agg(F.count("*").alias("n")), "pii-votes")
    if counts.isEmpty():
        return open_spans
    chance = sensitivity(counts)
    features = VectorAssembler(inputCols=[*LABELERS, *FORMS], outputCol="features")
    examples = counts.withColumn("chance", chance).select("*", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("chance") * F.col("n")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), ((1 - F.col("chance")) * F.col("n")).alias("weight")))).alias("e"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30).fit(
        features.transform(examples.select("*", "e.*")))
    # Written as arithmetic: a chance of at least one half is a weighted sum of at least zero.
    keys = [*LABELERS, *FORMS]
    score = sum((F.col(k) * float(w) for k, w in zip(keys, model.coefficients)), F.lit(float(model.intercept)))
    accepted = stored(counts.where(score >= 0).select(*keys), "pii-accepted")
    return open_spans.join(F.broadcast(accepted), keys, "left_semi")  # at most a few thousand rows


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs (doc_id, text, ...)``.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``;
    ``base_spans`` and ``spans``: ``kind:start:end`` of those four kinds, and of
    all kinds (``number`` and ``secret`` as well), in the order of ``KINDS``,
    then of ``start``, comma-joined.  Positions count code points; the end is
    exclusive.  Spans of different kinds may overlap.  A NULL text counts as
    empty; ids may repeat or be NULL; other columns are ignored.
    """
    matched = _candidates(docs)
    spans = _spans(matched)
    accepted = spans.where(F.col("kind").isin(*BASE)).unionByName(_sensitive(spans))
    order = reduce(lambda c, k: c.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    entry = F.struct(order.alias("order"), "start", F.concat_ws(":", "kind", "start", "stop").alias("span"))
    by_row = accepted.groupBy("row").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE], F.sort_array(F.collect_list(entry)).alias("all"))
    joined = lambda entries: F.coalesce(F.array_join(F.transform(entries, lambda e: e["span"]), ","), F.lit(""))
    return matched.select("doc_id", "row").join(by_row, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in BASE],
        joined(F.filter("all", lambda e: e["order"] < len(BASE))).alias("base_spans"), joined(F.col("all")).alias("spans"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, with a digest of the spans found by fixed patterns."""
    found = find_personal_data(read_table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", *[f"n_{k}" for k in BASE], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
