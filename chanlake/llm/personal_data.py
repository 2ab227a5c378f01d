"""Personal data in texts: direct identifiers, and the terms that give them away.

E-mail and IP addresses, card and phone numbers are found by their form. Masking them
is not enough where another word points to the same person, so the corpus is asked how
much each word of a text with an identifier says about it. With probabilities over distinct
texts, a term t reveals the share

    log(p(e, t) / (p(e) p(t))) / -log p(e)

of an identifier e's information: 1 when t never occurs without e. Terms above a
threshold are protected in every document that holds the identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.llm.stored import map_rows, stored
from chanlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Different texts in which a term must meet an identifier before it is judged.
LEAST_TEXTS = 3
THRESHOLD = 0.9

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
NO_DIGIT = re.compile(r"[^0-9]")

SPAN = "array<struct<kind: string, start: int, end: int>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of EMAIL, found from their @ so that long words cost no retries."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if match := EMAIL.match(text, start):
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _at_most_255(digits: str) -> bool:
    """Numbers of any length compare, of which Python converts only short ones."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every direct identifier, by kind and then by start."""
    found = [("email", *span) for span in _emails(text)]
    if "." in text:
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(_at_most_255(part) for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NO_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 8 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return found


def terms_of(text: str) -> list[str]:
    """The distinct lower-case words of a text."""
    return sorted({w.lower() for w in WORD.findall(text)})


def _detect(text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row = TaskContext.get().partitionId() << 36
        spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                         ("end", pa.int32())]))
        for batch in batches:
            doc = batch.column(0)
            spans, entities, digests = [], [], []
            for value in pc.fill_null(doc.field(text), ""):
                value = value.as_py()
                found = identifiers(value)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
                entities.append(sorted({
                    xxhash.xxh3_64_intdigest(f"{kind}:{value[a:b].lower()}") - (1 << 63)
                    for kind, a, b in found}))
                digests.append(xxhash.xxh3_128_digest(value))
            rows = np.arange(next_row, next_row + batch.num_rows)
            next_row += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(rows), pa.array(spans, spans_type),
                 pa.array(entities, pa.list_(pa.int64())), pa.array(digests, pa.binary())],
                ["doc", "row", "spans", "entities", "digest"])
    return run


def _share(together: Column, entity_docs: Column, term_docs: Column, total: float) -> Column:
    """Share of an entity's information that a term reveals, from document counts."""
    apart = F.greatest(entity_docs * F.greatest(term_docs, together) / together, F.lit(1.0))
    return F.log(total / apart) / F.log(total / F.least(entity_docs, F.lit(total - 1)))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [terms_of(value.as_py() or "") for value in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("entities"), pa.array(terms, pa.list_(pa.string()))],
            ["entities", "terms"])


def revealing_terms(found: DataFrame, text: str, least_texts: int = LEAST_TEXTS,
                    threshold: float = THRESHOLD) -> DataFrame:
    """entity, term and the share of the entity's information that the term reveals.

    All counts are of distinct texts, so copies of a document neither give nor hide
    evidence. Identifiers in fewer than ``least_texts`` texts cannot have a term. A term is
    in at least the texts that hold any identifier with it; pairs that this already rules
    out, such as those of common words, are left out before the terms that remain are
    counted in the whole corpus.
    """
    total = float(max(2, found.select("digest").distinct().count()))
    texts = found.select("digest", "entities", F.col("doc").getField(text).alias("text"))
    holding = stored(texts.where(F.size("entities") > 0).dropDuplicates(["digest"]).select(
        "entities", "text").mapInArrow(_terms, "entities array<long>, terms array<string>"),
        "terms-with-identifiers")
    entities = holding.select(F.explode("entities").alias("entity")).groupBy("entity").agg(
        F.count(F.lit(1)).alias("entity_docs")).where(F.col("entity_docs") >= least_texts)
    beside = holding.select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("beside_docs"))
    together = holding.select(F.explode("entities").alias("entity"), "terms").join(
        entities.select("entity"), "entity", "left_semi").select(
        "entity", F.explode("terms").alias("term")).groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("together")).where(F.col("together") >= least_texts)
    likely = stored(together.join(entities, "entity").join(beside, "term").where(_share(
        F.col("together"), F.col("entity_docs"), F.col("beside_docs"), total) >= threshold),
        "likely-terms")
    words = texts.select("digest", F.explode(F.array_distinct(F.split(
        F.lower("text"), r"[^\p{L}]+"))).alias("term"))
    in_docs = words.join(likely.select("term").distinct(), "term").distinct().groupBy("term").agg(
        F.count(F.lit(1)).alias("term_docs"))
    return likely.join(in_docs, "term").select("entity", "term", _share(
        F.col("together"), F.col("entity_docs"), F.col("term_docs"), total).alias("share")).where(
        F.col("share") >= threshold)


def _mask(text: str):
    def clean(value: str, spans: list[dict], terms: list[str] | None) -> tuple[str, list[dict]]:
        if terms:
            taken = [(s["start"], s["end"]) for s in spans]
            wanted = set(terms)
            spans = spans + [
                {"kind": TERM, "start": m.start(), "end": m.end()} for m in WORD.finditer(value)
                if m[0].lower() in wanted and not any(a < m.end() and m.start() < b
                                                      for a, b in taken)]
        parts, end = [], 0
        for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= end:
                parts += [value[end:span["start"]], f"[{span['kind'].upper()}]"]
            end = max(end, span["end"])
        return "".join([*parts, value[end:]]), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, spans, terms = (batch.column(n) for n in ("doc", "spans", "terms"))
            texts, all_spans = [], []
            for value, own, extra in zip(doc.field(text), spans.to_pylist(), terms.to_pylist()):
                masked, own = clean(value.as_py() or "", own, extra)
                texts.append(masked if value.is_valid else None)
                all_spans.append(own)
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(texts, pa.string()), pa.array(all_spans, spans.type)],
                ["doc", "masked", "spans"])
    return run


def protect(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Each whole row of ``docs`` in the struct ``doc``, its ``masked`` text and its ``spans``.

    Spans count code points, end exclusive: direct identifiers by kind and start, then
    revealing terms. In the masked text each is generalised to its kind, as ``[EMAIL]``.
    A null text stays null and has no spans; an empty table gives no rows.
    """
    found = stored(map_rows(
        docs, _detect(text), f"row long, spans {SPAN}, "
        "entities array<long>, digest binary"), "identifiers")
    reveal = stored(revealing_terms(found, text, threshold=threshold), "revealing-terms")
    terms = stored(found.select("row", F.explode("entities").alias("entity"))
                   .join(reveal, "entity").groupBy("row")
                   .agg(F.collect_set("term").alias("terms")), "terms-by-row")
    both = found.select("doc", "row", "spans").join(terms, "row", "left").select(
        "doc", "spans", "terms")
    return both.mapInArrow(_mask(text), T.StructType([
        both.schema["doc"], T.StructField("masked", T.StringType()), both.schema["spans"]]))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` masked, all other columns unchanged."""
    return protect(docs, text).select(*[
        F.col("masked").alias(c) if c == text else F.col("doc").getField(c).alias(c)
        for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: identifiers of each kind, a digest of where they are, and all spans."""
    spans = protect(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "spans")

    def count(kind: str) -> Column:
        of_kind = F.filter("spans", lambda s: s["kind"] == kind)
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return spans.select("doc_id", *map(count, KINDS), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
