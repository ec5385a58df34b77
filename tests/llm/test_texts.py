"""Operators working on one text at a time, and the pipeline, on made-up texts."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from emiscope.llm import (decontamination, html_text, language_id, packing, personal_data, sharding, token_counts)


def test_packed_pieces_give_the_tokens_back(documents, odd_rows, tokenizers):
    rows = [(k, t) for k, (_, t) in enumerate(odd_rows)] + [(50, "It's 10:30, <|endoftext|> x y DON'T stop!..")]
    library = Tokenizer.from_file(os.path.join(tokenizers, packing.TOKENIZER))
    pieces = defaultdict(list)
    packed = packing.pack_binary(documents(rows)).collect()
    for p in packed:
        assert p.length & (p.length - 1) == 0 and p.length <= 2048 and p.offset == 0
        pieces[p.doc_id].append(p)
    assert len({p.sequence_id for p in packed}) == len(packed)
    for i, text in rows:
        ids = np.frombuffer(b"".join(p.tokens for p in sorted(pieces[i], key=lambda p: p.start)), np.uint32)
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids + [1]
    assert packing.pack_binary(documents([])).count() == 0


def test_buckets_hold_sequences_of_one_length_and_lose_none(spark, documents, odd_rows, tmp_path):
    packed = packing.pack_binary(documents(odd_rows))
    packing.write_buckets(packed, str(tmp_path / "buckets"))
    expected = Counter((r.doc_id, r.start, r.length, bytes(r.tokens)) for r in packed.collect())
    found = Counter()
    for folder in (tmp_path / "buckets").glob("length=*"):
        length = int(folder.name.removeprefix("length="))
        for r in spark.read.parquet(str(folder)).collect():
            assert len(r.tokens) == 4 * length
            found[r.doc_id, r.start, length, bytes(r.tokens)] += 1
    assert found == expected


def test_prefix_counts_equal_the_library(documents, odd_rows, tokenizers):
    path = os.path.join(tokenizers, token_counts.TOKENIZER)
    library = Tokenizer.from_file(path)
    size = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for text in ["Well, it's  10:30\n\n  <|endoftext|>now", "", " a   b ", "naïve 漢字!!"]:
        counts = token_counts.prefix_counts(text, path)
        assert [counts.at(n) for n in range(len(text) + 1)] == [size(text[:n]) for n in range(len(text) + 1)]
        for limit in range(size(text) + 1):
            assert counts.longest_within(limit) == max(n for n in range(len(text) + 1) if size(text[:n]) <= limit)
    got = token_counts.count_tokens(documents(odd_rows), 10).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in got) == Counter(
        (i, len((t or "").encode()), size(t or ""), size(t or "") > 10) for i, t in odd_rows)


def speech(rng, language: str, words: int) -> str:
    stems = {"aa": ["the", "thing", "shore", "with"], "bb": ["el", "una", "queso", "años"], "cc": ["что", "это", "был"]}
    return " ".join(rng.choice(stems[language]) + rng.choice(["", "", "s", "n"]) for _ in range(words))


def test_languages_of_texts_and_spans(spark, documents):
    rng = random.Random(1)
    learn = spark.createDataFrame([(speech(rng, k, 30), k) for k in ("aa", "bb", "cc") for _ in range(20)]
                                  + [(None, "aa"), ("words", None)], "text string, lang string")
    model = language_id.fit_language_model(learn)
    first, second = speech(rng, "aa", 20), speech(rng, "bb", 12)
    rows = [(1, first), (2, f"{first}. {second}"), (3, speech(rng, "cc", 5)), (4, None), (5, "12 !?"), (6, "漢字")]
    got = {r.doc_id: r for r in language_id.label_languages(documents(rows), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "aa", "cc", "und", "und"]
    assert got[6].lang_pred in model.languages and got[4].score == 0
    assert [s["lang"] for s in got[2].spans] == ["aa", "bb"] and abs(got[2].spans[1]["start"] - len(first) - 2) < 8
    assert {r.doc_id for r in language_id.keep_identified(documents(rows), model).collect()} == {1, 2, 3}
    empty = language_id.fit_language_model(learn.limit(0))
    assert language_id.label_languages(documents(rows), empty).where("lang_pred = 'und'").count() == 6


def test_texts_without_letters_have_no_language(spark, documents):
    learn = spark.createDataFrame([("the thing что это", "aa")], "text string, lang string")
    model = language_id.fit_language_model(learn)
    rows = list(enumerate(["😀", "— 12", "“…”", "½ ② Ⅷ ३", "٣٤", "’", "_", "😀 the"]))
    got = {r.doc_id: (r.lang_pred, r.score, len(r.spans)) for r in language_id.label_languages(documents(rows), model).collect()}
    assert got == {i: ("und", 0.0, 0) for i in range(7)} | {7: ("aa", 1.0, 1)}
    assert [r.doc_id for r in language_id.keep_identified(documents(rows), model).collect()] == [7]
    unlearned = language_id.fit_language_model(learn.limit(0))
    assert language_id.keep_identified(documents(rows), unlearned).count() == len(rows)


def test_texts_in_unlearned_languages_go(spark, documents):
    rng = random.Random(4)
    learn = spark.createDataFrame([(speech(rng, k, 30), k) for k in ("aa", "bb", "cc") for _ in range(20)],
                                  "text string, lang string")
    model = language_id.fit_language_model(learn)
    mixed = ". ".join(speech(rng, k, 12) for k in ("aa", "bb", "cc") * 2)
    rows = [(1, mixed), (2, speech(rng, "bb", 4)), (3, "kaikki ihmiset syntyvät vapaina ja tasavertaisina"),
            (4, "人人生而自由 在尊严和权利上一律平等"), (5, "όλοι οι άνθρωποι γεννιούνται ελεύθεροι"), (6, None)]
    assert {r.doc_id for r in language_id.keep_identified(documents(rows), model).collect()} == {1, 2}


def test_one_language_agrees_with_the_full_search():
    rng = np.random.default_rng(5)
    for _ in range(300):
        scores = rng.normal(0, 3, (rng.integers(1, 12), 3))
        only = language_id.one_language(scores, 12.0)
        if only is not None:
            assert set(language_id.best_path(scores, 12.0)) == {only}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><a href=x>Home</a></nav><div class="cookie-notice">We use them all the time and it is the way.</div>
<article><h1>Short title</h1><p>This is the first paragraph of the text, and it is as long as it has to be&nbsp;&amp; more.
<p>Short end.</p><div class=comments><p>I was the first to write that it is so, and you are not the one.</p></div></article>
<aside>Other things that are on the side of the page and have to go, as all of them do.</aside>
<form><label>Name</label></form><script>if (a < b) "</p>";</script><footer>&copy; me</footer></body></html>"""


def test_main_text_of_pages(spark):
    assert html_text.main_text(PAGE) == ("Short title\nThis is the first paragraph of the text, and it is as long as "
                                         "it has to be & more.\nShort end.")
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (3, "u", "<p <a"), (4, "u", "<" * 50_000)],
                                  "page_id long, url string, html string")
    got = html_text.extract_pages(pages).collect()
    assert len(got) == 5 and all(r.n_chars == len(r.text) for r in got)
    assert html_text.extract_pages(pages.limit(0)).count() == 0


PARAGRAPH = "The {} part of the text is here, and it is as long as it has to be for a part of an article."


def test_an_article_stays_whatever_wraps_it():
    first, second, reader = (PARAGRAPH.format(w) for w in ("first", "second", "reader's"))
    article, comments = f"<p>{first}</p><p>{second}</p>", f"<div class='comments'>{f'<article><p>{reader}</p></article>' * 9}</div>"
    for page in (f"<div class='no-sidebar'>{article}</div>", f"<form>{article}</form>", f"<div id=widget><form>{article}</form></div>",
                 f"<div class='has-comments'><article>{article}</article>{comments}</div>",
                 f"<article>{article}</article>{comments}", f"<div class=ad><p>{reader}</p></div><main>{article}</main>"):
        kept = html_text.main_text(f"<body><nav><a href=x>menu</a></nav>{page}<footer>end</footer></body>")
        assert kept == f"{first}\n{second}", page
    assert html_text.main_text(f"<p>{first} <span class=share>Share</span> {second}</p>") == f"{first} {second}"


def test_articles_in_languages_without_known_stop_words():
    finnish = ("Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, "
               "ja heidän on toimittava toisiaan kohtaan veljeyden hengessä. Jokainen on oikeutettu tähän.")
    page = f"<ul><li><a href=x>Etusivu</a></li></ul><h1>Otsikko</h1><p>{finnish}</p><p>Lyhyt loppu.</p><ul><li><a href=y>Muut</a></li></ul>"
    assert html_text.main_text(page) == f"Otsikko\n{finnish}\nLyhyt loppu."


# Made-up addresses and numbers; the card number only satisfies the check sum.
PRIVATE = "Mail a.b+c@mail.example.org. or x@y, call +1 (743) 555-3824, pay 4970 8561 0163 8289 from 10.0.0.300 or 10.0.0.30"


def test_personal_data_by_form():
    assert [(k, PRIVATE[a:b]) for k, a, b in personal_data.base_spans(PRIVATE)] == [
        ("email", "a.b+c@mail.example.org"), ("ip", "10.0.0.30"), ("card", "4970 8561 0163 8289"),
        ("phone", "+1 (743) 555-3824")]
    rng = random.Random(3)
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(2000):
        text = "".join(rng.choices("a.@-é ", k=14))
        assert personal_data.emails(text) == [m.span() for m in pattern.finditer(text)]


def test_terms_that_give_an_entity_away(documents):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    text = lambda n: " ".join(word() for _ in range(n))
    # made-up notes: one signature before one address, and the same name elsewhere without it
    rows = [(i, text(40)) for i in range(2000)]
    rows += [(3000 + i, f"{text(30)} regards the treasurer Quimby q@mail.example.org") for i in range(8)]
    rows += [(4000, f"{text(20)} ask Quimby about it"), (5000, None), (5000, None)]
    copied = text(60)   # near copies with an address of their own give no term away
    rows += [(6000 + i, f"{word()} {copied} z@mail.example.org {word()}") for i in range(30)]
    docs = documents(rows)
    found = personal_data.find_personal_data(docs)
    spans = {r.doc_id: [(s["kind"], s["start"], s["end"]) for s in r.spans] for r in found.collect()}
    terms = lambda i: {dict(rows)[i][a:b] for k, a, b in spans[i] if k in personal_data.ADDED}
    assert found.count() == docs.count() and spans[5] == [] == spans[5000]
    assert {"treasurer", "Quimby"} <= terms(3000) and terms(4000) == {"Quimby"} and not terms(6000)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, found).collect()}
    assert "Quimby" not in masked[3007] + masked[4000] and masked[3007].endswith("[EMAIL]") and masked[5000] is None
    assert masked[7] == dict(rows)[7]


def test_personal_data_of_odd_rows(documents, odd_rows):
    found = personal_data.find_personal_data(documents(odd_rows))
    assert found.count() == len(odd_rows) and found.where("size(spans) > 0").count() == 0
    assert personal_data.find_personal_data(documents([])).count() == 0


def test_benchmark_passages_with_replaced_words(spark, documents):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(n)] for n in (30, 25, 4)]
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(9, None), (None, "x")],
                                      "item_id long, text string")
    changed = [word() if k in (11, 23) else w for k, w in enumerate(items[0])]
    around = lambda words: " ".join([word() for _ in range(15)] + words + [word() for _ in range(15)])
    rows = [(1, around(items[0]).upper()), (2, around(changed)), (3, around(items[2])), (4, around(items[1][:6])),
            (5, around([])), (6, None), (7, ""), (8, around(items[0][:14] + items[1][3:20]))]
    got = decontamination.find_passages(documents(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 0), (2, 0), (3, 2), (8, 0), (8, 1)}
    assert {r.doc_id: r.equal_tokens for r in got if r.item_id == 0}[2] == 28
    left = decontamination.drop_contaminated(documents(rows), benchmark)
    assert {r.doc_id for r in left.collect()} == {4, 5, 6, 7}
    assert decontamination.find_passages(documents([]), benchmark).count() == 0
    assert decontamination.find_passages(documents(rows), benchmark.limit(0)).count() == 0


def test_passages_whatever_the_quotation_marks_and_scripts(spark, documents):
    plain = """he said "it's the seventh long river of the northern valley" and left"""
    curly = plain.replace("'", "\u2019").replace('"', "\u201c", 1).replace('"', "\u201d")
    chinese = "\u4eba\u4eba\u751f\u800c\u81ea\u7531\u5728\u5c0a\u4e25\u548c\u6743\u5229\u4e0a\u4e00\u5f8b\u5e73\u7b49"
    benchmark = spark.createDataFrame([(1, plain), (2, chinese)], "item_id long, text string")
    rows = [(1, f"so\u2014{curly}\u2026 then"), (2, f"\u4ed6\u8bf4{chinese}\u3002\u597d"), (3, "\u4ed6\u8bf4\u3002\u597d \u2019")]
    got = decontamination.find_passages(documents(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 2)}


def best_overlap(text: list[str], item: list[str]) -> int:
    """Equal words of the best stretch, tried at every shift and between every two places."""
    best = (0, 0)
    for shift in range(-len(item), len(text)):
        score = equal = 0
        for k, word in enumerate(item):
            if 0 <= k + shift < len(text):
                same = text[k + shift] == word
                score, equal = score + (1 if same else -decontamination.REPLACED_COST), equal + same
                if score < 0:
                    score = equal = 0
                best = max(best, (score, equal))
    return best[1]


def test_passages_match_a_comparison_of_everything(spark, documents):
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(rng.randint(12, 30))] for _ in range(12)]
    texts = []
    for _ in range(80):
        text = [word() for _ in range(rng.randint(0, 20))]
        for item in rng.sample(items, rng.randint(0, 2)):
            start = rng.randrange(len(item) - 7)
            part = [word() if rng.random() < 0.12 else w for w in item[start:start + rng.randint(7, 30)]]
            text += part + [word() for _ in range(rng.randint(3, 9))]
        texts.append(text)
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    got = decontamination.find_passages(documents([(k, ", ".join(t)) for k, t in enumerate(texts)]), benchmark).collect()
    want = {(d, i): best_overlap(t, item) for d, t in enumerate(texts) for i, item in enumerate(items)}
    want = {k: n for k, n in want.items() if n >= decontamination.EQUAL_TOKENS}
    assert len(want) > 20 and {(r.doc_id, r.item_id): r.equal_tokens for r in got} == want


def test_masks_hit_every_passage():
    equal_tokens, cost = decontamination.EQUAL_TOKENS, decontamination.REPLACED_COST
    masks = [re.compile(f"(?={mask.replace('0', '.')})") for mask in decontamination.MASKS]

    # a passage never falls below its start in score, so its first equal tokens form one of these
    def beginnings(so_far: str, equal: int, score: int):
        if equal == equal_tokens:
            yield so_far
            return
        yield from beginnings(so_far + "1", equal + 1, score + 1)
        if score >= cost:
            yield from beginnings(so_far + "0", equal, score - cost)

    found = list(beginnings("1", 1, 1))
    assert len(found) > 200 and all(any(mask.search(b) for mask in masks) for b in found)


def test_short_runs_and_reused_item_ids(spark, documents):
    rng = random.Random(10)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    first, second = words(30), words(20)
    benchmark = spark.createDataFrame([(1, " ".join(first)), (1, " ".join(second))], "item_id long, text string")
    around = lambda run: " ".join(words(5) + run + words(5))
    rows = [(1, around(first[8:18])), (2, around(second[3:13])), (2, around(first[:11])), (3, around(first[8:17]))]
    got = decontamination.find_passages(documents(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.equal_tokens) for r in got) == [(1, 1, 10), (2, 1, 10), (2, 1, 11)]


def test_only_rows_with_a_passage_are_dropped(spark, documents):
    item = "alpha bravo charlie delta echo foxtrot golf hotel india juliett kilo lima"
    benchmark = spark.createDataFrame([(1, item), (2, "Yes"), (3, "of the")], "item_id long, text string")
    rows = [(None, f"so {item} it is"), (None, "yes, one of the clean texts"), (None, None), (4, item), (4, "clean")]
    left = decontamination.drop_contaminated(documents(rows), benchmark).collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter([rows[1], rows[2], rows[4]])


def test_shards_are_even_and_stable(documents):
    names = [f"s{k}" for k in range(10)]
    before, after = sharding.slot_owners(names, 1009), sharding.slot_owners(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.15 * 1009
    got = sharding.assign_shards(documents([(i, "t") for i in range(500)] + [(7, "t"), (None, None)]), names, 1009)
    shards = {(r.doc_id, r.shard) for r in got.collect()}
    assert got.count() == 502 and len(shards) == 501 and len({s for _, s in shards}) == 10


def test_pipeline_on_stored_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0.5 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
