"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass looks at
each block alone: length, share of text inside links and share of stop words
make it good, bad or undecided. The second pass gives undecided blocks, mostly
short ones, the label of their nearest decided neighbours. Blocks inside
elements that don't hold the article (menus, forms, adverts, comments and the
like, told by tag name or by the words in class, id and role) are left out
before the first pass. Such a name may also be given to what wraps the whole page, so
a form or a named element stays if the article element, or else most of the text, is inside it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SHORT = 70
LONG = 200
MANY_LINKS = 0.33
SOME_STOP_WORDS = 0.08
MANY_STOP_WORDS = 0.15
# With fewer stop words than this in all its text, a page is in a language whose stop words aren't known.
NO_STOP_WORDS = 0.04
# Share of a page's text that makes an element its wrapper.
MOST = 0.75

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a about all also an and are as at be been but by can for from had has have he her his i if in into is it its
more no not of on one or other out she so that the their them then there these they this to was we were what
when which who will with would you your
au aux avec ce ces cette comme dans de des deux du elle en est et il ils je la le les leur lui mais ne nous on
ou par pas plus pour qu que qui sa se ses si son sont sur un une vous
aber als am auch auf aus bei bin bis da dass dem den der des die durch ein eine einem einen einer er es
für hat ich ihr im ist man mit nach nicht noch nur oder sich sie sind so um und uns von vor war wie wir zu zum zur
al como con cuando del desde donde el ella ellos era es esta este fue ha hay las lo los me mi muy nos o para
pero por porque ser sin sobre su sus también tiene todo una y ya
""".split())

# Elements whose text is never part of the article.
LEFT_OUT_TAGS = frozenset("""
aside button canvas datalist dialog footer form head iframe menu nav noscript object option select svg template
""".split())
# Elements whose content is not markup: skipped up to their end tag.
RAW_TAGS = frozenset("script style textarea title xmp".split())
# Words in class, id or role naming such elements.
LEFT_OUT_WORDS = frozenset("""
ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification
pagination popup promo promoted promotion related replies respond search share sharing sidebar signup social sponsor
sponsored subscribe toolbar widget
""".split())
BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^'\">]|\"[^\"]*+\"|'[^']*+'|['\"])*?)(?:>|\Z)",
    re.DOTALL)
NAMING = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    linked: int
    heading: bool
    in_article: bool
    inside: tuple[int, ...]


def _left_out(name: str, rest: str, in_article: bool) -> bool:
    if name in LEFT_OUT_TAGS or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "article", "main") or not rest:
        return False
    named = " ".join(a or b or c for a, b, c in NAMING.findall(rest))
    return not LEFT_OUT_WORDS.isdisjoint(re.split(r"[^a-z]+", named.lower()))


def page_blocks(page: str) -> list[Block]:
    """The page's blocks outside left-out elements, in order, with white space collapsed."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    # name, left out for good, inside an article, numbers of the elements around it that may wrap the page
    open_tags: list[tuple[str, bool, bool, tuple[int, ...]]] = [("", False, False, ())]
    doubtful = 0
    around_article: tuple[int, ...] | None = None
    links = 0
    heading = False

    def close_block():
        nonlocal heading
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, len(" ".join(html.unescape("".join(linked)).split())),
                                heading, open_tags[-1][2], open_tags[-1][3]))
        parts.clear()
        linked.clear()
        heading = False

    def add(text: str):
        if text and not open_tags[-1][1]:
            parts.append(text)
            if links:
                linked.append(text)

    place = 0
    while match := MARKUP.search(page, place):
        add(page[place:match.start()])
        place = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if name in RAW_TAGS and not match["end"]:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, place)
            place = end.end() if end else len(page)
            continue
        if name == "a":
            links = 0 if match["end"] else 1
        if name == "br":
            add(" ")
        if name in BLOCK_TAGS:
            close_block()
            links = 0
        if match["end"]:
            depth = next((d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d][0] == name), 0)
            if depth:
                del open_tags[depth:]
            continue
        if name in BLOCK_TAGS and open_tags[-1][0] == "p":
            open_tags.pop()
        if name in VOID_TAGS or match["rest"].endswith("/"):
            continue
        _, out, in_article, inside = open_tags[-1]
        left_out = not out and _left_out(name, match["rest"], in_article)
        if left_out and name in BLOCK_TAGS and (name == "form" or name not in LEFT_OUT_TAGS | {"header"}):
            inside = (*inside, doubtful)
            doubtful += 1
            left_out = False
        out = out or left_out
        if name in ARTICLE_TAGS and not out and around_article is None:
            around_article = inside
        if name in BLOCK_TAGS or out and not open_tags[-1][1]:
            open_tags.append((name, out, in_article or name in ARTICLE_TAGS, inside))
        heading = heading or name in HEADINGS
    add(page[place:])
    close_block()
    wrappers = set(around_article or ())
    if around_article is None:
        sizes = Counter()
        for block in blocks:
            sizes.update(dict.fromkeys(block.inside, len(block.text)))
        wrappers = {element for element, size in sizes.items() if size >= MOST * sum(len(b.text) for b in blocks)}
    return [b for b in blocks if wrappers.issuperset(b.inside)]


def stop_share(text: str) -> float:
    words = WORDS.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def first_label(block: Block, known_language: bool = True) -> bool | None:
    """True for article text, False for the rest, None where one block alone can't tell.

    Without known stop words, length alone makes a block good.
    """
    if block.linked > MANY_LINKS * len(block.text):
        return False
    if len(block.text) < SHORT or block.heading:
        return None
    if not known_language:
        return True if len(block.text) >= LONG else None
    density = stop_share(block.text)
    if density >= MANY_STOP_WORDS or density >= SOME_STOP_WORDS and len(block.text) >= LONG:
        return True
    return None if block.in_article or density >= SOME_STOP_WORDS else False


def main_text(page: str | None) -> str:
    """The article of a page: its good blocks joined by line breaks; empty for null or without one.

    An undecided block follows its decided neighbours within the same part of
    the page (the article element or what is around it). If they disagree, a
    heading follows the next one and other blocks follow the nearer, the good
    one at equal distance. Without any decided neighbour a block is kept only
    inside an article element.
    """
    blocks = page_blocks(page or "")
    known = stop_share(" ".join(b.text for b in blocks)) >= NO_STOP_WORDS
    first = [first_label(b, known) for b in blocks]
    before: list[tuple[int, bool] | None] = []
    after: list[tuple[int, bool] | None] = []
    for order, found in ((range(len(blocks)), before), (range(len(blocks) - 1, -1, -1), after)):
        last: dict[bool, tuple[int, bool]] = {}
        for i in order:
            if first[i] is not None:
                last[blocks[i].in_article] = (i, first[i])
            found.append(last.get(blocks[i].in_article))
    after.reverse()
    kept = []
    for i, block in enumerate(blocks):
        label = first[i]
        if label is None:
            back, ahead = before[i], after[i]
            if not back or not ahead:
                label = (back or ahead or (i, block.in_article))[1]
            elif block.heading:
                label = ahead[1]
            elif i - back[0] == ahead[0] - i:
                label = back[1] or ahead[1]
            else:
                label = (back if i - back[0] < ahead[0] - i else ahead)[1]
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. Returns one row per input row: ``page_id``, ``url``, ``text``
    (empty for a null page or one without an article) and ``n_chars``.
    """
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"],
                           T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def extract(batches):
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
