"""Detection and masking of personal data and of terms that give it away.

Addresses and numbers are found by their form. The texts may hold terms that
reveal the same person or account even after masking. How much a term tells is
estimated from the corpus: of the information in an entity, -log2 P(entity),
a term leaves -log2 P(entity | term) untold. A term that only ever occurs in texts with one
entity leaves nothing. Terms that leave little are generalised, those that leave
next to nothing removed, wherever they stand, with the entity or without it.

Copies share all their words, so a term must accompany an entity in several texts that
aren't copies of each other, and in more of them than chance explains.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.llm.word_encoder import WordMemo
from emiscope.session import fresh_output_dir
from emiscope.sources.tables import write_table

KINDS = ("email", "ip", "card", "phone")
ADDED = ("generalise", "remove")
# Texts, none a copy of another, in which a term must accompany an entity to count.
MIN_SUPPORT = 3
# Of all the texts in which a term accompanies an entity, one in so many must be no copy of another.
MAX_COPIES = 4
# Bits of surprise, over all its texts, if a term met an entity there by chance.
MIN_EVIDENCE = 30.0
# Words in a row that are compared to tell copies.
SHINGLE_WORDS = 5
# Bits left untold: 1 when every other text with the term has the entity, 0.25 when five in six do.
GENERALISE_BITS = 1.0
REMOVE_BITS = 0.25
# Places of the table that tells tasks which terms need counting.
FILTER_PLACES = 1 << 20

NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long runs of letters cost nothing."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data told by its form, by kind and place."""
    found = [("email", start, end) for start, end in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def terms_of(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Terms (lower-cased, start, end) of a text outside the given spans."""
    found, taken = [], sorted((a, b) for _, a, b in spans)
    place = 0
    for match in TERM.finditer(text):
        while place < len(taken) and taken[place][1] <= match.start():
            place += 1
        if place == len(taken) or match.end() <= taken[place][0]:
            found.append((match[0].lower(), *match.span()))
    return found


def sketches(words: list[str]) -> list[int]:
    """Two numbers that copies mostly share and other texts mostly don't: the least hashes of their shingles."""
    shingles = {" ".join(words[i:i + SHINGLE_WORDS]).encode() for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}
    return [min(crc32(s, seed) for s in shingles) for seed in (1, 0x9E3779B1)]


SPAN = "struct<kind: string, start: int, end: int>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _scan(texts: DataFrame, kind: str) -> DataFrame:
    """Base spans of every text; of those that have some, also the entities, the terms beside them and sketches."""
    def scan(batches):
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                found = base_spans(text)
                words = [t for t, _, _ in terms_of(text, found)] if found else []
                rows.append(([{"kind": k, "start": a, "end": b} for k, a, b in found],
                             list({text[a:b] for _, a, b in found}), sorted(set(words)), sketches(words) if found else []))
            spans, entities, terms, marks = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(spans, _SPAN_TYPE), pa.array(entities, pa.list_(pa.string())),
                 pa.array(terms, pa.list_(pa.string())), pa.array(marks, pa.list_(pa.int64()))],
                names=["doc_id", "row", "spans", "entities", "terms", "sketches"])

    return texts.mapInArrow(scan, f"doc_id {kind}, row long, spans array<{SPAN}>, entities array<string>, "
                                  "terms array<string>, sketches array<long>")


def _places(terms: DataFrame) -> np.ndarray:
    """A table of fixed size that holds the place of every term."""
    places = terms.select(F.pmod(F.crc32("term"), F.lit(FILTER_PLACES)).alias("place")).distinct().toArrow()
    table = np.zeros(FILTER_PLACES, bool)
    table[places.column("place").to_numpy().astype(np.int64)] = True
    return table


def _document_counts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, documents) for the given terms, counted over all texts."""
    wanted = _places(terms)

    def count(batches):
        counted = WordMemo(lambda word: bool(wanted[crc32(word.encode()) % FILTER_PLACES]))
        for batch in batches:
            seen: dict[str, int] = {}
            for text in batch.column("text"):
                for word in filter(counted.__getitem__, set(TERM.findall((text.as_py() or "").lower()))):
                    seen[word] = seen.get(word, 0) + 1
                counted.trim()
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()),
                                              pa.array(list(seen.values()), pa.int64())], names=["term", "n"])

    return (texts.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
            .join(terms, "term", "left_semi"))


def revealing_terms(texts: DataFrame, found: DataFrame, generalise_bits: float, remove_bits: float) -> DataFrame:
    """(term, kind) for every term that tells enough about some entity; kind is ``generalise`` or ``remove``."""
    spark = texts.sparkSession
    documents = max(found.count(), 2)
    held = found.where(F.size("entities") > 0).select("row", "terms", "sketches", F.explode("entities").alias("entity"))
    # A text stands for itself where no earlier one with the entity has either of its sketches.
    firsts = (held.select("entity", "row", F.posexplode("sketches").alias("which", "sketch"))
              .groupBy("entity", "which", "sketch").agg(F.min("row").alias("row"))
              .groupBy("entity", "row").agg((F.count(F.lit(1)) == 2).alias("own")).where("own"))
    firsts = write_table(firsts, fresh_output_dir(spark, "entity_texts"))
    often = firsts.groupBy("entity").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= MIN_SUPPORT)
    times = held.groupBy("entity").agg(F.count(F.lit(1)).alias("times")).join(often.select("entity"), "entity")
    times = write_table(times, fresh_output_dir(spark, "entities"))
    together = (held.drop("sketches").join(times.select("entity"), "entity").join(firsts, ["entity", "row"], "left")
                .select("entity", "own", F.explode("terms").alias("term"))
                .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"), F.count("own").alias("support"))
                .where((F.col("support") >= MIN_SUPPORT) & (F.col("support") * MAX_COPIES >= F.col("together")))
                .join(times, "entity"))
    rarity = -F.log2(F.least(F.col("times") / F.lit(float(documents)), F.lit(1 - 1e-9)))
    pairs = together.where(F.col("support") * rarity >= MIN_EVIDENCE).select("term", "together")
    pairs = write_table(pairs, fresh_output_dir(spark, "term_pairs"))
    if pairs.isEmpty():
        return pairs.select("term", F.lit("").alias("kind"))
    untold = F.min(-F.log2(F.least(F.col("together") / F.col("n"), F.lit(1.0)))).alias("untold")
    terms = pairs.join(_document_counts(texts, pairs.select("term").distinct()), "term").groupBy("term").agg(untold)
    kind = F.when(F.col("untold") <= remove_bits, "remove").otherwise("generalise").alias("kind")
    return write_table(terms.where(F.col("untold") <= generalise_bits).select("term", kind), fresh_output_dir(spark, "revealing"))


def _occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(row, term, start, end) wherever one of ``terms`` stands outside personal data, and some other terms."""
    wanted = _places(terms)

    def find(batches):
        known = WordMemo(lambda word: bool(wanted[crc32(word.encode()) % FILTER_PLACES]))
        for batch in batches:
            found = []
            for row, value in zip(batch.column("row").to_pylist(), batch.column("text")):
                text = value.as_py() or ""
                if any(map(known.__getitem__, set(TERM.findall(text.lower())))):
                    found += [(row, *term) for term in terms_of(text, base_spans(text)) if known[term[0]]]
                known.trim()
            rows, names, starts, ends = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(names, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                names=["row", "term", "start", "end"])

    return texts.select("row", "text").mapInArrow(find, "row long, term string, start int, end int")


def find_personal_data(docs: DataFrame, generalise_bits: float = GENERALISE_BITS,
                       remove_bits: float = REMOVE_BITS) -> DataFrame:
    """Spans of personal data, and of terms giving it away, in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``row`` (names the id and text for
    :func:`mask_personal_data`) and ``spans``, an array of (kind, start, end) in
    characters: ``email``, ``ip``, ``card``, ``phone``, then ``generalise`` and
    ``remove`` for revealing terms, each kind by place. A null text is empty.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    found = write_table(_scan(texts, docs.schema["doc_id"].dataType.simpleString()),
                        fresh_output_dir(docs.sparkSession, "personal_data"))
    terms = revealing_terms(texts, found, generalise_bits, remove_bits)
    spans = found.select("doc_id", "row", "spans")
    if terms.isEmpty():
        return spans
    added = (_occurrences(texts, terms).join(terms, "term").select("row", "kind", "start", "end").distinct()
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("added")))
    return spans.join(added, "row", "left").select(
        "doc_id", "row", F.when(F.col("added").isNull(), F.col("spans")).otherwise(F.concat("spans", "added")).alias("spans"))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with personal data named by kind, revealing terms as [TERM] or gone."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], {"remove": "", "generalise": "[TERM]"}.get(kind, f"[{kind.upper()}]")]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the spans of :func:`find_personal_data` masked in ``text``; null texts stay null."""
    spans = found.groupBy(F.col("row").alias("_row")).agg(F.any_value("spans").alias("_spans"))
    joined = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(spans, "_row", "left").drop("_row")
    names = docs.columns

    def mask(batches):
        for batch in batches:
            texts = [None if t is None else masked(t, [(s["kind"], s["start"], s["end"]) for s in spans or []])
                     for t, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names], names=names)

    return joined.mapInArrow(mask, docs.schema)
