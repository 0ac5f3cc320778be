"""Main text of web pages, guided by a wrapper inferred for each host.

Pages of one host come from the same templates. A wrapper is a regular expression without unions over
their tags: it starts as one page's token stream, and every further page is aligned with it. Where they
differ, repeated stretches become iterators and one-sided stretches become optional; text is a slot.
The wrapper tells where the host keeps its articles and which containers only repeat links. Each page is
then read with its host's rules. Blocks that stand on nearly all pages of a host belong to the template where they
come before or after all that varies.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpi_ledger.session import written

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <(script|style)\b.*?(?:</\1\s*>|\Z) | <[!?][^>]*>
    | <(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.I | re.S | re.X)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary
    table tbody tfoot thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr".split())     # their end tags may be left out
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold no article text, and words in a class, id or role that may say so of others.
LEFT_OUT = frozenset("""aside button dialog footer form head header iframe menu nav noscript object select svg template
    textarea title""".split())
LEFT_OUT_WORDS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies disqus footer header login menu modal nav navbar navigation newsletter notice
    notices popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
ROOTS = ("article", "main")
TEXT, LINK = "#text", "#link"
FEW = 5                 # fewer pages of a host may all be versions of one article
LONGEST_REPEAT = 12     # tokens of one turn of an iterator, before inner iterators are folded


def _words(more: str, ids: bool = True) -> set[str]:
    found = " ".join("".join(m[1:]) for m in ATTRIBUTE.findall(more) if ids or m[0].lower() != "id")
    return set(re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", found).lower())) if found else set()


def _label(name: str, more: str) -> str:
    return " ".join([name, *sorted(_words(more) - {""})]) if "=" in more else name


def _pieces(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """The page as text and the tag after it, in turn."""
    at = 0
    for tag in TOKEN.finditer(page):
        yield page[at:tag.start()], tag
        at = tag.end()
    yield page[at:], None


def stream(page: str) -> list[str]:
    """Block tags and text slots of a page, slots within links marked as such."""
    out, links = [], 0
    for text, tag in _pieces(page):
        if text.strip():
            out.append(LINK if links else TEXT)
        name = tag and tag["name"] and tag["name"].lower()
        if name == "a":
            links = 0 if tag["end"] else 1
        elif name in BLOCKS or name in LEFT_OUT:
            out.append("/" + name if tag["end"] else _label(name, tag["more"]))
    return out


def fold(items: list) -> list:
    """Turn stretches that repeat themselves into iterators, written ["+", ...]."""
    out, at = [], 0
    while at < len(items):
        for n in range(1, LONGEST_REPEAT + 1):
            turn, end = items[at:at + n], at + n
            while len(turn) == n and items[end:end + n] == turn:
                end += n
            if end > at + n:
                out.append(["+", *turn] if n > 1 or isinstance(turn[0], str) else turn[0])
                at = end
                break
        else:
            out.append(items[at])
            at += 1
    return out if len(out) == len(items) else fold(out)


def align(a: list, b: list) -> list:
    """The wrapper that matches what either wrapper matches."""
    keys = [[json.dumps(x) for x in side] for side in (a, b)]
    out = []
    for same, i, j, k, m in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        left, right = a[i:j], b[k:m]
        if same == "equal":
            out += left
        elif len(left) == len(right) == 1 and all(isinstance(x, list) for x in left + right):
            kind = "?" if "?" in (left[0][0], right[0][0]) else "+"
            out.append([kind, *align(left[0][1:], right[0][1:])])
        else:
            out += [x[0] if len(x) == 1 and x[0][0] == "?" else ["?", *x] for x in (left, right) if x]
    return fold(out)


def infer(wrappers: list[list]) -> list:
    """One wrapper for all, aligned one after the other; equal ones count once."""
    distinct = [json.loads(x) for x in sorted({json.dumps(w) for w in wrappers})]
    merged = distinct[0]
    for other in distinct[1:]:
        merged = align(merged, other)
    return merged


def rules(wrapper: list) -> tuple[str, list[str], list[str]]:
    """Element that holds the articles (none: ""), labels of containers in which only links repeat, and
    labels that sound like page furniture but hold article text.

    The latter hold a heading and text besides it. If all text is in containers that sound so, the one
    with most of it counts too. A label that holds text anywhere in the wrapper is no menu.
    """
    root, iterated, filled, stack = "", set(), set(), []
    texts, headed, free = Counter(), set(), False

    def walk(items: list, repeated: bool, lowest: int = 0) -> None:
        nonlocal root, free, headed
        for item in items:
            if isinstance(item, list):
                # An end tag that some pages lack at this place closes nothing opened before it.
                walk(item[1:], repeated or item[0] == "+", len(stack) if item[0] == "?" else lowest)
            elif item in (TEXT, LINK):
                if item == TEXT:
                    filled.update(stack)
                elif repeated:
                    iterated.update(stack)
                names = {label.split()[0] for label in stack}
                if item == TEXT and not names & LEFT_OUT:
                    doubtful = {label for label in stack if _sounds_left_out(label)}
                    free |= not doubtful
                    if names & HEADINGS:
                        headed |= doubtful
                    else:
                        texts.update(doubtful)
            elif item.startswith("/"):
                same = [i for i in range(lowest, len(stack)) if stack[i].split()[0] == item[1:]]
                if same:
                    del stack[same[-1]:]
            elif item not in ("?", "+"):
                name = item.split()[0]
                if name in ROOTS and (not root or ROOTS.index(name) < ROOTS.index(root)):
                    root = name
                if name not in VOID:
                    stack.append(item)

    walk(wrapper, False)
    sections = headed & set(texts)
    if texts and not free:
        sections.add(max(sorted(texts), key=texts.get))
    return root, sorted(iterated - filled - {"html", "body"}), sorted(sections)


def _sounds_left_out(label: str) -> bool:
    name, *words = label.split()
    return name not in HEADINGS and name not in ("html", "body") and not LEFT_OUT_WORDS.isdisjoint(words)


def main_text(page: str, root: str = "", menus: frozenset[str] = frozenset(), sections: frozenset[str] = frozenset()) -> str:
    """Blocks of the main text, one per line.

    With a ``root`` element that the page has, only text within it counts; otherwise the whole body
    does, without the containers ``menus``. Of several root elements, those within the fewest containers
    that sound like page furniture count, so teasers beside an article are left out and an article is
    found wherever it stands. ``sections`` are containers to keep whatever they are called. Within a
    root element, ids name what a part is about and do not speak against it. Character references are
    decoded and white space within a block becomes one space.
    """
    rooted = bool(root) and re.search(rf"<{root}\b", page, re.I) is not None
    found, block, inside, skipped, depth = {0: []}, [], 0, "", 0
    around, level = [], 0       # open containers outside the root that sound like furniture: name and depth

    def close() -> None:
        if line := " ".join("".join(block).split()):
            found.setdefault(level, []).append(line)
        block.clear()

    for text, tag in _pieces(page):
        if text and not skipped and (inside or not rooted):
            block.append(html.unescape(text))
        name = tag and tag["name"] and tag["name"].lower()
        if not name:
            continue
        if skipped:
            if name == skipped and name not in CLOSED_BY_NEXT:
                depth += -1 if tag["end"] else 1
            elif skipped in CLOSED_BY_NEXT and (name in BLOCKS):
                depth = 0
            if depth > 0 or tag["end"]:
                skipped = skipped if depth > 0 else ""
                continue
            skipped = ""
        if name in BLOCKS:
            close()
        elif name in ("td", "th"):
            block.append(" ")
        if rooted and name == root:
            if not inside:
                level = len(around)
            inside = max(0, inside + (-1 if tag["end"] else 1))
            continue
        if rooted and not inside:
            for i in range(len(around) - 1, -1, -1):
                if around[i][0] == name:
                    around[i][1] += -1 if tag["end"] else 1
                    if not around[i][1]:
                        del around[i:]
                    break
        if not tag["end"] and name not in VOID and name not in ("html", "body") and not tag["more"].endswith("/"):
            more = tag["more"]
            doubtful = "=" in more and name not in HEADINGS and _words(more, not inside) & LEFT_OUT_WORDS
            if rooted and not inside:
                if name in LEFT_OUT or doubtful:
                    around.append([name, 1])
            elif name in LEFT_OUT or doubtful and _label(name, more) not in sections or not rooted and _label(name, more) in menus:
                skipped, depth = name, 1
    close()
    return "\n".join(found[min((k for k in found if found[k]), default=0)])


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, list] = {}
    for batch in batches:
        seen: dict[str, set[str]] = {}
        for host, page in zip(*(c.to_pylist() for c in batch.columns)):
            seen.setdefault(host, set()).add(json.dumps(fold(stream(page))))
        for host, pages in seen.items():
            found[host] = infer([json.loads(p) for p in pages] + ([found[host]] if host in found else []))
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(map(json.dumps, found.values()), pa.string())],
                                     ["host", "wrapper"])


def _host_rules(partial: pa.Table) -> pa.Table:
    wrapper = infer([json.loads(w) for w in partial.column("wrapper").to_pylist()])
    root, menus, sections = rules(wrapper)
    return pa.table({"host": partial.column("host")[:1], "wrapper": [json.dumps(wrapper)], "root": [root],
                     "menus": pa.array([menus], pa.list_(pa.string())), "sections": pa.array([sections], pa.list_(pa.string()))})


def wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` and the rules read from it, for the ``host`` and ``page`` columns of ``pages``.

    Every task aligns the pages it reads, so a host sends one wrapper per task and no page is shuffled.
    """
    partial = pages.select("host", "page").mapInArrow(_partial_wrappers, "host string, wrapper string")
    return partial.groupBy("host").applyInArrow(
        _host_rules, "host string, wrapper string, root string, menus array<string>, sections array<string>")


def without_template(texts: DataFrame) -> DataFrame:
    """``texts`` without the template lines around them, which nine in ten different texts of their ``host`` share.

    Shared lines between lines of the text's own stay, and so does the one that introduces the first of these: they
    are headings of the article, like "Ingredients" in recipes. Where a host has few texts, one that shares more
    than half of its lines is taken for a version of another and stays whole.
    """
    lines = F.split("text", "\n")
    held = texts.filter("text <> ''").select("host", F.xxhash64("text").alias("page"), lines.alias("lines"))
    shared = (held.select("host", "page", F.explode(F.transform("lines", lambda x: F.xxhash64(x))).alias("line"))
              .groupBy("host", "line").agg(F.count_distinct("page").alias("n")).filter("n > 1"))
    pages = held.groupBy("host").agg(F.count_distinct("page").alias("n_pages"))
    template = written(shared.join(pages, "host").filter("10 * n >= 9 * n_pages").groupBy("host", "n_pages")
                       .agg(F.collect_set("line").alias("template")), "template")
    own = F.transform(lines, lambda x: ~F.array_contains("template", F.xxhash64(x)))
    first = F.greatest(F.array_position("own", True) - 1, F.lit(1))
    last = F.size("own") + 1 - F.array_position(F.reverse("own"), True)
    kept = F.when(F.array_contains("own", True), F.slice(lines, first.cast("int"), (last - first + 1).cast("int")))
    n_own = F.size(F.filter("own", lambda x: x))
    whole = F.col("template").isNull() | (F.col("n_pages") < FEW) & (2 * n_own < F.size(lines))
    return texts.join(template, "host", "left").withColumn("own", own).withColumn(
        "text", F.when(whole, F.col("text")).otherwise(F.coalesce(F.array_join(kept, "\n"), F.lit("")))).select(*texts.columns)


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url``, the main ``text`` and its length ``n_chars`` (long) for every row of ``pages``.

    A null or empty page has the empty text. Pages without a url share one wrapper. Other columns are
    ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^\s*(?:[^:/?#]+:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), host.alias("host"),
                        F.coalesce(F.col(f"`{page}`"), F.lit("")).alias("page"))
    known = written(wrappers(rows), "wrappers").select("host", "root", "menus", "sections")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p, r or "", frozenset(m or ()), frozenset(s or ())) for p, r, m, s in
                     zip(*(batch.column(c).to_pylist() for c in ("page", "root", "menus", "sections")))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("key", "url", "host")), pa.array(texts, pa.string())],
                                             ["key", "url", "host", "text"])

    schema = T.StructType([T.StructField("key", pages.schema[key].dataType), T.StructField("url", T.StringType()),
                           T.StructField("host", T.StringType()), T.StructField("text", T.StringType())])
    texts = rows.join(known, "host", "left").select("key", "url", "host", "page", "root", "menus", "sections").mapInArrow(read, schema)
    return (without_template(written(texts, "texts"))
            .select(F.col("key").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars")))
