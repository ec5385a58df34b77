"""Language identification of documents and of the spans inside them.

Languages are learned from labelled documents: byte n-gram frequencies per
language, held in a table of fixed size, and the scripts each language is
written in. A word's script narrows the languages it can belong to, its
n-grams score them, and a Viterbi pass over the words, paying a penalty for
every change of language, labels the spans of a mixed text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.llm.buckets import chunks
from emiscope.llm.characters import spacing_out

NGRAM = 4
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
SPREAD = np.uint32(0x9E3779B1)
SMOOTHING = 0.5
SWITCH_PENALTY = 25.0
# A text is in the learned languages if its n-grams tell at least this share of what theirs usually do.
MIN_FIT = 0.4
WRONG_SCRIPT = -50.0
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
DOCS_PER_BATCH = 256

WORD = re.compile(r"[^\W\d_]+")
SEPARATORS = re.compile(r"[\W\d_]+")
# Fractions, numerals in circles and the like, which patterns take for letters.
_no_numerals = spacing_out(lambda c: c.isnumeric() and not c.isalpha() and not c.isdecimal())
BEYOND_LATIN = re.compile("[\u0370-\U0010ffff]")

# First code points of the letter ranges of the world's larger scripts.
SCRIPT_STARTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Odia"), (0x0B80, "Tamil"),
    (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"),
    (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "Other"),
    (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x18B0, "Other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Other"), (0x2C60, "Latin"), (0x2C80, "Other"),
    (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"), (0xA000, "Other"),
    (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Latin"),
    (0xFB07, "Other"), (0x20000, "Han"),
]
_STARTS = np.array([start for start, _ in SCRIPT_STARTS])
SCRIPTS = list(dict.fromkeys(name for _, name in SCRIPT_STARTS))
_SCRIPT_AT = [SCRIPTS.index(name) for _, name in SCRIPT_STARTS]


def script_of(word: str) -> int:
    """Position in SCRIPTS of the script of the word's first letter."""
    return _SCRIPT_AT[int(np.searchsorted(_STARTS, ord(word[0]), side="right")) - 1]


def without_numerals(text: str | None) -> str:
    """The text with a space for every numeral that isn't a digit; empty for null."""
    return _no_numerals(text or "")


def marked_words(text: str) -> np.ndarray:
    """The text's words in lower case as bytes, each between double underscores; empty without words."""
    marked = f"_{SEPARATORS.sub('_', text)}_".replace("_", "__").replace("____", "__").lower().encode()
    return np.frombuffer(marked if len(marked) > 2 else b"", np.uint8)


def ngram_places(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the n-grams within words, and where each word's n-grams begin among them."""
    mark = marked == ord("_")
    code = np.zeros(len(marked) - NGRAM + 1, np.uint32)
    for k in range(NGRAM):
        code += marked[k:k + len(code)].astype(np.uint32) << np.uint32(8 * k)
    inside = ~(mark[1:len(code) + 1] & mark[2:len(code) + 2])
    begins = inside & mark[:len(code)] & mark[1:len(code) + 1]
    return ((code * SPREAD) >> np.uint32(32 - BUCKET_BITS))[inside], np.flatnonzero(begins[inside])


def scripts_of(text: str, words: int) -> np.ndarray:
    """Script of each of the text's words."""
    if not BEYOND_LATIN.search(text):
        return np.zeros(words, np.int64)
    return np.array([script_of(w) for w in WORD.findall(text)], np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A column per language: scores of the n-gram places, and 0 or a penalty for each script.

    A place scores above 0 where the language uses it more than even chance
    would; ``usual`` is the mean score of an n-gram in each language's own texts.
    """

    languages: list[str]
    ngrams: np.ndarray
    scripts: np.ndarray
    usual: np.ndarray

    def word_scores(self, text: str | None) -> np.ndarray:
        """Log-likelihood of each word in each language over even chance, far lower where its script is not used."""
        marked = marked_words(text or "")
        if not len(marked) or not self.languages:
            return np.empty((0, len(self.languages)), np.float32)
        places, begins = ngram_places(marked)
        return np.add.reduceat(self.ngrams[places], begins, axis=0) + self.scripts[scripts_of(text, len(begins))]

    def knows(self, text: str | None, min_fit: float, penalty: float) -> bool:
        """Whether the words fit the languages they are labelled with; False without words.

        Each word is held against what its own language usually scores, so the
        answer depends neither on the number of languages nor on their mixture.
        """
        text = without_numerals(text)
        marked = marked_words(text)
        if not len(marked) or not self.languages:
            return False
        places, begins = ngram_places(marked)
        if not len(begins):
            return False
        scores = np.add.reduceat(self.ngrams[places], begins, axis=0)
        labelled = scores + self.scripts[scripts_of(text, len(begins))]
        only = one_language(labelled, penalty)
        path = np.array(best_path(labelled, penalty) if only is None else [only] * len(begins))
        usual = self.usual[path] * np.diff(begins, append=len(places))
        return bool(scores[np.arange(len(path)), path].sum() >= min_fit * usual.sum())


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn a model from every row of ``labelled`` (columns text and lang).

    Rows with a null text or lang are passed over. Tasks count n-grams and
    scripts, Spark adds the counts up, and what reaches the driver is at most
    BUCKETS + len(SCRIPTS) numbers per language whatever the input size.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for part in chunks(batches, DOCS_PER_BATCH):
            seen: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                text = without_numerals(text)
                marked = marked_words(text)
                if len(marked):
                    places, begins = ngram_places(marked)
                    seen.setdefault(lang, []).extend((places, BUCKETS + scripts_of(text, len(begins))))
            for lang, found in seen.items():
                total = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                total += np.bincount(np.concatenate(found).astype(np.int64), minlength=len(total))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()),
                 pa.array(total[used], pa.int64())], names=["lang", "place", "n"])

    counts = (labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
              .mapInArrow(count, "lang string, place long, n long")
              .groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow())
    lang = np.array(counts.column("lang").to_pylist(), dtype=object)
    place = counts.column("place").to_numpy()
    n = counts.column("n").to_numpy()
    languages = sorted(set(lang))
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    for k, name in enumerate(languages):
        table[place[lang == name], k] = n[lang == name]
    grams, scripts = table[:BUCKETS], table[BUCKETS:]
    scores = np.log(BUCKETS * (grams + SMOOTHING) / (grams.sum(axis=0) + SMOOTHING * BUCKETS))
    usual = (grams * scores).sum(axis=0) / np.maximum(grams.sum(axis=0), 1)
    written = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    # a script no language is written in excludes none of them
    barred = np.where(written | ~written.any(axis=1, keepdims=True), 0.0, WRONG_SCRIPT)
    return LanguageModel(languages, scores.astype(np.float32), barred.astype(np.float32), usual)


def one_language(scores: np.ndarray, penalty: float) -> int | None:
    """The language of every word, if the best path provably never switches.

    That holds for the language with the highest total when over no stretch of
    words another one gains more than half the penalty on it: any path with a
    switch then pays more than it gains.
    """
    best = int(np.argmax(scores.sum(axis=0)))
    gain = np.cumsum(scores - scores[:, [best]], axis=0)
    low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    return best if (gain - low).max() <= penalty / 2 else None


def best_path(scores: np.ndarray, penalty: float) -> list[int]:
    """Viterbi: the labelling of words with the highest score minus switches times penalty."""
    rows = scores.tolist()
    value = rows[0]
    came_from = []
    for row in rows[1:]:
        top = max(value)
        lead = value.index(top)
        switched = top - penalty
        came_from.append([lead if switched > v else k for k, v in enumerate(value)])
        value = [s + (switched if switched > v else v) for s, v in zip(row, value)]
    path = [value.index(max(value))]
    for back in reversed(came_from):
        path.append(back[path[-1]])
    return path[::-1]


def label_text(text: str | None, model: LanguageModel, penalty: float) -> tuple[str, float, list[dict]]:
    """Language, its share of the words, and the spans of one text."""
    text = without_numerals(text)
    languages, scores = model.languages, model.word_scores(text)
    if not len(scores):
        return UNKNOWN, 0.0, []
    only = one_language(scores, penalty)
    if only is not None:
        # the last word ends where the text read from behind has its first letter
        start, end = WORD.search(text).start(), len(text) - WORD.search(text[::-1]).start()
        return languages[only], 1.0, [{"start": start, "end": end, "lang": languages[only]}]
    path = best_path(scores, penalty)
    spans: list[dict] = []
    for match, k in zip(WORD.finditer(text), path):
        if spans and spans[-1]["lang"] == languages[k]:
            spans[-1]["end"] = match.end()
        else:
            spans.append({"start": match.start(), "end": match.end(), "lang": languages[k]})
    votes = np.bincount(path, minlength=len(languages))
    return languages[int(votes.argmax())], float(votes.max() / len(path)), spans


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Language of every document and of its spans.

    Only ``text`` is read for the prediction; ``doc_id`` is passed on and other
    columns are ignored. Returns one row per input row: ``doc_id``;
    ``lang_pred``, the language labelling most words (ties: first by name);
    ``score``, its share of the words, 0 to 1; ``spans``, an array of (start,
    end, lang) in characters from the first word to the last. A null text, one
    without letters, or a model without languages gives ``und``, 0 and no spans.
    """
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches):
        for part in chunks(batches, DOCS_PER_BATCH):
            found = [label_text(t, model, penalty) for t in part.column("text").to_pylist()]
            langs, shares, spans = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(spans, span_type)], names=["doc_id", "lang_pred", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        label, f"doc_id {kind}, lang_pred string, score double, "
               "spans array<struct<start: int, end: int, lang: string>>")


def keep_identified(docs: DataFrame, model: LanguageModel, min_fit: float = MIN_FIT,
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The documents written in the model's languages, one or several, all columns kept.

    A document goes if it has no words, or if its n-grams fit the languages
    found in it less than ``min_fit`` times as well as those languages' own
    texts do: it is then in a language or script the model has not learned.
    A model without languages can't tell, so every document stays.
    """
    if not model.languages:
        return docs

    def keep(batches):
        for part in chunks(batches, DOCS_PER_BATCH):
            yield part.filter(pa.array([model.knows(t, min_fit, penalty) for t in part.column("text").to_pylist()],
                                       pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
