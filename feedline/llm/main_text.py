"""The main text of web pages, by the template that pages of a host share.

Pages of one host are compared as streams of tokens. Tokens that occur
equally often on every page form an equivalence class; classes that keep
their order nest into the host's template. What lies between its tokens are
slots. Those that hold the same words on most pages, only links, or little of
what differs between pages are the template's own; the rest is the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.sinks.workspace import staged

GROUP_PAGES = 64  # pages of a host compared with one another, on average

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)|<\Z""",
    re.S,
)
_LABEL = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is not markup.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "html", "hr", "li", "main", "menu",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: A start tag that ends an open element of these kinds.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_ASIDE = {"aside", "dialog", "footer", "form", "head", "menu", "nav", *_RAW}
_MAIN = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_NEVER_ASIDE = {"html", "body", "main", *_HEADINGS}
#: Elements that may hold a whole article.
_HOLDERS = {"body", "center", "div", "form", "html", "section", "table", "tbody", "td", "tr"}
#: Controls inside a line of text.
_CONTROLS = {"button", "datalist", "select"}
_ADVERT_LABEL = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|promo\w*|sponsor\w*)(?:$|[\s_-])", re.I)
_ASIDE_LABEL = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|login|menus?|modal|nav|navbar|navigation"
    r"|newsletter|notices?|pagination|popup|promo\w*|related|replies|responses|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widgets?)(?![a-z])",
    re.I,
)

Path = tuple[str, ...]
Block = tuple[Path, str, bool]  # the open elements around a text, the text, whether it is all links
DIFFERENT_PAGES = 4  # fewer do not tell a template's words from an article's


@dataclass
class Page:
    """Blocks of text with the open elements around each, and where each kind
    of element begins."""

    blocks: list[Block] = field(default_factory=list)
    starts: dict[Path, list[int]] = field(default_factory=lambda: defaultdict(list))


def _token(name: str, rest: str) -> str:
    labels = " ".join(next(filter(None, m.groups()[1:]), "") for m in _LABEL.finditer(rest)) if "=" in rest else ""
    return f"{name} {labels}" if labels else name


def _name(element: str) -> str:
    return element.split(" ", 1)[0]


def read_page(html: str) -> Page:
    """Tokens and blocks of one page. Elements left open end where their
    parent does, and all end with the page, so a page cut short still has
    whole elements. Controls and adverts inside a line are left out."""
    page, path, text, at = Page(), (), [], 0
    in_link, linked, length = False, 0, 0
    hidden, inner = "", []  # the control or advert that is open, and the elements open in it

    def add(part: str) -> None:
        nonlocal linked, length
        if part and not hidden:
            text.append(part)
            size = len(part.strip())
            length += size
            linked += size * in_link

    def flush() -> None:
        nonlocal linked, length
        if joined := " ".join(unescape("".join(text)).split()):
            page.blocks.append((path, joined, linked == length))
        text.clear()
        linked = length = 0

    while m := _TAG.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name in _RAW and not m["end"]:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if hidden:
            if m["end"]:
                if name in inner:
                    while inner.pop() != name:
                        pass
                    continue
                if name == hidden:
                    hidden = ""
                    continue
                if name not in _BLOCKS:
                    continue
            elif name not in _BLOCKS or not path or _name(path[-1]) not in _CLOSES.get(name, {"p"}):
                if name == hidden or name in _BLOCKS - _VOID:
                    inner.append(name)
                continue
            hidden = ""  # the element around it ends here
            inner.clear()
        if name == "br":
            text.append(" ")
        if name == "a":
            in_link = not m["end"]
        if name not in _BLOCKS:
            if not m["end"] and name not in _VOID and (name in _CONTROLS or _ADVERT_LABEL.search(_token("", m["rest"]))):
                hidden = name
            continue
        flush()
        if name in _VOID:
            continue
        if m["end"]:
            depth = next((i for i in range(len(path) - 1, -1, -1) if _name(path[i]) == name), None)
            path = path if depth is None else path[:depth]
            continue
        while path and _name(path[-1]) in _CLOSES.get(name, {"p"}):
            path = path[:-1]
        path = (*path, _token(name, m["rest"]))
        page.starts[path].append(m.start())
    add(html[at:])
    flush()
    return page


def deduce_template(pages: list[Page]) -> set[Path]:
    """Element kinds that belong to the template of these pages.

    Kinds with the same number of occurrences on each page form a class. A
    class is valid if its first elements come in one order on all pages that
    have it. It nests into the template if the element around it is part of
    the template too.
    """
    vectors: dict[Path, list[int]] = {}
    for i, page in enumerate(pages):
        for path, starts in page.starts.items():
            vectors.setdefault(path, [0] * len(pages))[i] = len(starts)
    classes = defaultdict(list)
    for path, vector in vectors.items():
        classes[tuple(vector)].append(path)
    valid = set()
    for vector, paths in classes.items():
        having = [p for p, n in zip(pages, vector, strict=True) if n]
        orders = {tuple(sorted(paths, key=lambda path, p=p: p.starts[path][0])) for p in having}
        if 2 * len(having) >= len(pages) and len(orders) == 1:
            valid.update(paths)
    template: set[Path] = set()
    for path in sorted(valid, key=len):
        if len(path) == 1 or path[:-1] in template:
            template.add(path)
    return template


def _set_apart(element: str) -> bool:
    """Whether an element's labels hint that it stands beside an article.

    Headings and the page itself are never beside one.
    """
    name, _, labels = element.partition(" ")
    return bool(labels) and name not in _NEVER_ASIDE and bool(_ASIDE_LABEL.search(labels))


def _beside(path: Path, around: set[Path]) -> bool:
    """Whether any element around a block, but for those `around` articles, is
    not part of an article."""
    inside = False
    for i, element in enumerate(path, 1):
        name = _name(element)
        inside = inside or name in _MAIN
        if path[:i] not in around and (name in _ASIDE or name == "header" and not inside or _set_apart(element)):
            return True
    return False


def around_articles(pages: list[Page]) -> set[Path]:
    """Element kinds that hold the article of a page, whatever their labels say.

    They are those around a page's longest article or main element, unless
    more text stands in no such element and has no label that sets it apart.
    On pages without one they are the kinds that hold over half of the text.
    """
    around: set[Path] = set()
    held: dict[Path, int] = defaultdict(int)
    whole: dict[Path, int] = defaultdict(int)
    for page in pages:
        articles: dict[Path, int] = defaultdict(int)
        inside: dict[Path, int] = defaultdict(int)
        total = plain = 0
        for path, text, _ in page.blocks:
            names = [_name(e) for e in path]
            if any(n in _ASIDE and n != "form" for n in names):
                continue
            total += len(text)
            main = next((i for i, n in enumerate(names, 1) if n in _MAIN), None)
            if main:
                articles[path[:main]] += len(text)
            elif "form" not in names and not any(map(_set_apart, path)):
                plain += len(text)
            for i in range(1, len(path) + 1):
                inside[path[:i]] += len(text)
        if articles:
            longest = max(articles, key=lambda p: (not _set_apart(p[-1]), articles[p]))
            if articles[longest] >= plain:
                around.update(longest[:i] for i in range(1, len(longest) + 1))
        else:
            for path, n in inside.items():
                held[path] += n
                whole[path] += total
    return around | {path for path, n in held.items() if 2 * n > whole[path]}


def template_texts(pages: list[set[str]]) -> tuple[set[str], bool]:
    """Blocks that over half of a host's different pages have, and whether
    there are enough different pages to tell.

    Pages are copies of one another if their longest blocks are the same,
    leaving out blocks that all pages have. Copies count as one page.
    """
    everywhere = set.intersection(*filter(None, pages)) if any(pages) else set()
    having: dict[str, set[str]] = defaultdict(set)
    different = set()
    for texts in pages:
        longest = max(texts - everywhere, key=lambda t: (len(t), t), default="")
        different.add(longest)
        for text in texts:
            having[text].add(longest)
    enough = len(different) >= DIFFERENT_PAGES
    return {t for t, found in having.items() if enough and 2 * len(found) > len(different)}, enough


def own_elements(pages: list[list[Block]], template: set[Path], fixed: set[str]) -> set[Path]:
    """Template elements that hold nothing of any article: boxes with the
    same words on most pages, and lists of nothing but links outside articles.

    A heading alone is no box, as articles may share their headings.
    """
    differs, unlinked, seen = set(), set(), set()
    for path, text, links in (block for page in pages for block in page):
        above = [path[:i] for i in range(1, len(path) + 1)]
        seen.update(above)
        if text not in fixed:
            differs.update(above)
        if not links:
            unlinked.update(above)
    boxes = {p for p in seen - differs if _name(p[-1]) not in _HEADINGS}
    menus = {p for p in seen - unlinked if _name(p[-1]) in {"ol", "ul"} and "article" not in map(_name, p)}
    return (boxes | menus) & template


def article_slot(pages: list[list[Block]], template: set[Path]) -> Path:
    """The innermost template element that holds nine tenths of the text that
    is no link."""
    held: dict[Path, int] = defaultdict(int)
    for path, text, links in (block for page in pages for block in page):
        for i in range(0 if links else len(path) + 1):
            held[path[:i]] += len(text)
    return max((p for p in held if p in template and _name(p[-1]) in _HOLDERS and 10 * held[p] >= 9 * held[()]), key=len, default=())


def _in_slot(path: Path, slot: Path) -> bool:
    """Whether a block is in a slot, or is a heading of it: a first-level one,
    or one in an element around the slot."""
    if path[: len(slot)] == slot:
        return True
    name = _name(path[-1]) if path else ""
    return name == "h1" or name in _HEADINGS and slot[: len(path) - 1] == path[:-1]


def main_texts(pages: list[Page]) -> list[str]:
    """The main text of each page of a host.

    Menus, adverts and the like that say what they are go first. If at least
    four pages differ, their template decides on what remains: its own boxes
    and menus go, and of pages that mark no article only the slot stays that
    holds nearly all that differs. Fewer pages keep all that remains, or their
    articles if they have any.
    """
    template, around = deduce_template(pages), around_articles(pages)
    beside: dict[Path, bool] = {}
    kept: list[list[Block]] = []
    for page in pages:
        for path, _, _ in page.blocks:
            if path not in beside:
                beside[path] = _beside(path, around)
        left = [block for block in page.blocks if not beside[block[0]]]
        marked = [block for block in left if any(_name(e) in _MAIN for e in block[0])]
        kept.append(marked or left)
    fixed, enough = template_texts([{text for _, text, _ in left} for left in kept])
    if enough:
        own = own_elements(kept, template, fixed)
        kept = [[b for b in left if not any(b[0][:i] in own for i in range(1, len(b[0]) + 1))] for left in kept]
        unmarked = [i for i, left in enumerate(kept) if not any(_name(e) in _MAIN for path, _, _ in left for e in path)]
        for i in unmarked:
            kept[i] = [b for b in kept[i] if b[1] not in fixed]
        slot = article_slot([kept[i] for i in unmarked], template)
        for i in unmarked:
            kept[i] = [b for b in kept[i] if _in_slot(b[0], slot)]
    return ["\n".join(text for _, text, _ in left) for left in kept]


def extract_main_text(pages: DataFrame, group_pages: int = GROUP_PAGES) -> DataFrame:
    """page_id, url, text (empty if there is none) and n_chars of every page.

    A null page is an empty one; pages without a usable address form a host
    of their own. Pages of a host are compared in groups of about
    `group_pages`, so that a host of any size is spread over many tasks.
    Pages travel compressed.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    counts = pages.select(host.alias("host")).groupBy("host").count().where(F.col("count") > group_pages)
    large = staged(counts.select("host", F.ceil(F.col("count") / group_pages).alias("parts")), "large-hosts")

    @F.pandas_udf("binary")
    def packed(html: pd.Series) -> pd.Series:
        press = zstandard.ZstdCompressor()
        return pd.Series([press.compress((h or "").encode("utf-8", "surrogatepass")) for h in html], dtype=object)

    named = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    dealt = named.join(large, "host", "left").select(
        "page_id", "url", "host", F.pmod(F.xxhash64("page_id"), F.coalesce("parts", F.lit(1))).alias("part"), packed("html").alias("text")
    )

    def extract(rows: pa.Table) -> pa.Table:
        press = zstandard.ZstdDecompressor()
        texts = main_texts([read_page(press.decompress(t.as_py()).decode("utf-8", "surrogatepass")) for t in rows["text"]])
        return rows.select(["page_id", "url"]).append_column("text", pa.array([t.encode("utf-8", "replace").decode() for t in texts], pa.string()))

    kinds = dict(pages.dtypes)
    found = dealt.groupBy("host", "part").applyInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of `pages`."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
