"""Secrets in texts: three fixed patterns, and strings that look random to a character model.

The patterns find assigned credentials, access key ids and long hex numbers.
Any other long run of key characters is compared under two Markov models of
adjacent characters, one of random strings and one of ordinary identifiers;
it counts as a secret when the logarithm of the likelihood ratio is high.
Everything is built from Spark's own functions and runs in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkferry.operators.clean import quoted
from sparkferry.session import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern for secrets; a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Runs that the character models judge. Their characters have codes from 43 to 122.
RUN = r"[A-Za-z0-9+/_=-]{16,}"
FIRST, WIDTH = 43, 80
SPAN = "array<struct<start:int,kind_order:int,end:int,kind:string>>"


def _spans(text: Column, pattern: str, order: int, kind: str, passes: Column | None,
           judge: Callable[[Column], Column] | None) -> Column:
    """Spans of the leftmost matches that ``judge`` (or the array ``passes``) accepts, in code points.

    What lies between the matches gives their positions: the text is split by
    the pattern, and the lengths of parts and matches are added up.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    accepted = F.transform(matches, judge) if passes is None else passes
    steps = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(matches, F.length).alias("size"), accepted.alias("ok"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.coalesce(step["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(step["ok"], F.array_append(state["found"], span))
                        .otherwise(state["found"]).cast(SPAN).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(steps, begin, add, lambda s: s["found"])).otherwise(F.array().cast(SPAN))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches; matches whose group is too short are left out after matching."""
    groups = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    return _spans(text, rule.pattern, order, rule.kind, F.transform(groups, lambda g: F.length(g) >= rule.least), None)


def _codes(run: Column) -> Column:
    return F.transform(F.split(run, ""), lambda c: F.ascii(c) - FIRST)


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratios of adjacent characters, random over ordinary, in row order."""

    ratios: tuple[float, ...]

    def evidence(self, run: Column) -> Column:
        """Logarithm of how much likelier a run is as a random string than as an identifier."""
        table = F.from_json(F.lit(json.dumps(self.ratios)), "array<double>")

        def add(state: Column, code: Column) -> Column:
            step = F.when(state["last"] >= 0, F.get(table, state["last"] * WIDTH + code)).otherwise(0.0)
            return F.struct(code.alias("last"), (state["sum"] + F.coalesce(step, F.lit(0.0))).alias("sum"))

        codes = F.filter(_codes(run), lambda c: c >= 0)
        return F.aggregate(codes, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), add, lambda s: s["sum"])


def fit_random_strings(samples: DataFrame, smoothing: float = 5.0) -> RandomStringModel:
    """Fit both models from labelled samples: columns ``run`` and ``random`` (boolean).

    Pairs of adjacent characters are counted in Spark; the driver gets at
    most 6,400 counts per label. Each character's followers are mixed with ``smoothing`` counts in the
    proportions of all followers, so unseen pairs have a defined ratio, and
    without any samples all ratios are 0.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.size("codes") - 1), lambda i: F.get("codes", i - 1) * WIDTH + F.get("codes", i))
    counts = (samples.where(F.length("run") > 1).select("random", F.filter(_codes(F.col("run")), lambda c: c >= 0).alias("codes"))
              .where(F.size("codes") > 1).select("random", F.explode(pairs).alias("pair"))
              .where(F.col("pair").between(0, WIDTH * WIDTH - 1)).groupBy("random", "pair").count().collect())
    logs = {}
    for label in (True, False):
        n = np.zeros(WIDTH * WIDTH)
        for r in counts:
            if r["random"] is label:
                n[r["pair"]] = r["count"]
        n = n.reshape(WIDTH, WIDTH)
        followers = (n.sum(axis=0) + 0.5) / (n.sum() + 0.5 * WIDTH)
        logs[label] = np.log((n + smoothing * followers) / (n.sum(axis=1, keepdims=True) + smoothing))
    return RandomStringModel(tuple(np.round(logs[True] - logs[False], 4).ravel().tolist()))


def labelled_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text", max_documents: int = 20_000) -> DataFrame:
    """Samples for the character models from at most ``max_documents`` texts.

    What the patterns assign as credentials or find as access keys is random;
    other runs of eight and more characters in the same texts are ordinary.
    """
    chosen = docs.select(quoted(key).alias("_key")).distinct().orderBy(F.xxhash64("_key"), "_key").limit(max_documents)
    texts = docs.select(quoted(key).alias("_key"), quoted(text).alias("text")).join(F.broadcast(chosen), "_key").select("text")
    assign, access = RULES[0], RULES[1]
    secret = F.filter(F.concat(F.regexp_extract_all("text", F.lit(assign.pattern), F.lit(assign.group)),
                               F.regexp_extract_all("text", F.lit(access.pattern), F.lit(access.group))),
                      lambda s: F.length(s) >= 12)
    rest = F.regexp_replace(F.regexp_replace("text", assign.pattern, " "), f"{access.pattern}|{RULES[2].pattern}", " ")
    runs = F.array(F.struct(F.lit(True).alias("random"), secret.alias("runs")),
                   F.struct(F.lit(False).alias("random"),
                            F.regexp_extract_all(rest, F.lit(r"[A-Za-z0-9+/_=-]{8,}"), F.lit(0)).alias("runs")))
    return texts.select(F.explode(runs).alias("s")).select("s.random", F.explode("s.runs").alias("run"))


def find_secrets(docs: DataFrame, model: RandomStringModel, *, text: str = "text", column: str = "secrets",
                 threshold: float = 15.0) -> DataFrame:
    """Add a column with the spans of all secrets, ordered by start, then by kind.

    A span has ``start`` and ``end`` in code points (end exclusive) and its
    ``kind``: ``assign``, ``access`` or ``hex`` for the patterns, ``random``
    for runs with evidence of at least ``threshold`` that touch none of the
    others. A null text counts as empty. A column of the same name is replaced.
    """
    content = F.coalesce(quoted(text), F.lit(""))
    found = F.concat(*[rule_spans(content, rule, order) for order, rule in enumerate(RULES)])
    random = _spans(content, RUN, len(RULES), "random", None, lambda run: model.evidence(run) >= threshold)
    kept = [quoted(c) for c in docs.columns if c.lower() != column.lower()]
    base, more = "_base_spans", "_random_spans"
    return (docs.select(*kept, found.alias(base), random.alias(more))
            .select(*kept, F.array_sort(F.concat(base, F.filter(more, lambda m: ~F.exists(
                base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))))).alias(column)))


def redact_secrets(docs: DataFrame, *, mask: str = "[secret]", threshold: float = 15.0) -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; ``n_chars`` follows the new text."""
    model = fit_random_strings(labelled_runs(docs))
    rows = docs.select(F.struct(*map(quoted, docs.columns)).alias("doc"), "text")  # whatever further columns are called
    found = find_secrets(rows, model, threshold=threshold)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        part = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        parts = F.array_append(F.array_append(state["parts"], part), F.lit(mask))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], parts).otherwise(state["parts"]).alias("parts"))

    clean = F.aggregate("secrets", start, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring("text", s["at"] + 1, F.length("text") - s["at"])))
    any_secret = F.size("secrets") > 0
    redacted = found.select("doc", any_secret.alias("changed"), F.when(any_secret, clean).otherwise(F.col("text")).alias("text"))
    chars = F.when(F.col("changed"), F.length("text"))
    new = {"text": F.col("text"), "n_chars": F.coalesce(chars, F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
           if "n_chars" in docs.columns else None}
    return redacted.select(*[new[c].alias(c) if c in new else F.col("doc").getField(c).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_random_strings(labelled_runs(docs))).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind_order"] < len(RULES))
    return found.select("doc_id", *[count(rule.kind) for rule in RULES], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
