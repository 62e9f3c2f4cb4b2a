"""Main text of web pages, by container paths that the pages of a host agree on.

Each page scores the elements that hold its text blocks and votes for the best one, named by its
path of tags and classes with digits generalised. A host's pages share templates, so the paths
with most votes are then used to extract all of its pages, also those whose own text is too
short to tell the article from its surroundings.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.session import materialize

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++ | "[^"]*" | '[^']*' | ["'])*+)>? | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE)
_ATTRIBUTES = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to the end tag, whatever it contains.
_RAW = set("script style textarea title noscript iframe template xmp".split())
_INLINE = set("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
_CONTAINERS = set("body div article section main center td".split())
#: An element of these that starts while one of the same set is open in its container ends that one.
_CLOSED_BY_NEXT = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
_BOILERPLATE_TAGS = _RAW | set("head nav header footer aside form menu button select svg dialog object canvas".split())
_BOILERPLATE_NAMES = re.compile(r"""(?:^|[\s_-])(?:
    nav|navbar|navigation|menu|header|masthead|footer|side-?bar|ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|
    consent|notice|alert|breadcrumbs?|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|
    search|comments?|replies|disqus|popup|modal|complementary|contentinfo|pagination|pager|widget
    )(?:$|[\s_\d-])""", re.IGNORECASE | re.VERBOSE)

#: Words that say where boilerplate stands or what holds it. A name with any other word, such as
#: ``share-price``, may be about the article's subject.
_PLACES = set("""area bar block body bottom box button buttons container content form group inner item items left link
    links list outer panel post posts right section side site slot top wrap wrapper""".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: What of an element's text is left out: nothing, all, or all but headings.
_SHOWN, _SKIPPED, _HEADINGS_ONLY = range(3)

#: Paths with a smaller share of a host's votes are not used; so there are 20 at most.
MIN_VOTES = 0.05


def _attributes(source: str) -> dict[str, str]:
    """A tag's attributes by name in lower case; of equal names the first counts."""
    return {name.lower(): a or b or c for name, a, b, c in reversed(_ATTRIBUTES.findall(source))}


def _may_be_subject(names: str) -> bool:
    """Whether every name that looks like boilerplate has a word of another kind."""
    return not any(all(part in _PLACES or _BOILERPLATE_NAMES.fullmatch(part) for part in re.split(r"[_\d-]+", name.lower()) if part)
                   for name in names.split() if _BOILERPLATE_NAMES.search(name))


def page_blocks(html: str | None) -> list[tuple[str, str, int]]:
    """The page's text blocks outside boilerplate, in order: the path of the containers around
    it, its text and how many characters of it are links.

    Elements named like boilerplate are left out, unless they turn out to be layout around the
    article, as ``content-sidebar-wrap`` is, or stand inside it, are named after something else too
    and aren't mostly links. An article's own header gives its headings."""
    html = html or ""
    blocks: list[tuple[str, str, int]] = []
    owners: list[int] = []  # for each block, the innermost element named like boilerplate
    # For each such element, the one around it, and whether it can be layout or part of the article.
    named = [(0, False, False)]
    articles: set[int] = set()  # those that hold a heading or an article
    stack: list[tuple[str, str, int, int]] = []  # tag, container path, what is left out, owner
    parts: list[str] = []
    links = at = 0

    def flush() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1][1] if stack else "", text, links))
            owners.append(stack[-1][3] if stack else 0)
        parts.clear()
        links = 0

    def close(depth: int) -> None:
        if any(tag not in _INLINE for tag, *_ in stack[depth:]):
            flush()
        del stack[depth:]

    while at < len(html):
        found = _TOKEN.search(html, at)
        if not (stack and stack[-1][2]):
            text = html[at:found.start() if found else len(html)]
            parts.append(text)
            links += len(text) if any(tag == "a" for tag, *_ in stack) else 0
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag == "br":
            parts.append(" ")
        if tag in _VOID:
            if tag not in _INLINE:
                flush()
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in _INLINE:
            flush()
            ends = next((group for group in _CLOSED_BY_NEXT if tag in group), {"p"})
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in ends | {"p"}:
                    close(depth)
                    break
                if stack[depth][0] in _CONTAINERS | {"ul", "ol", "dl", "table"}:
                    break
        _, path, skipped, owner = stack[-1] if stack else ("", "", _SHOWN, 0)
        attributes = _attributes(found[3]) if found[3] else {}
        # Ids of headings and paragraphs are anchors made of their text.
        told_by = ("class", "role") if tag in _HEADINGS or tag == "p" else ("class", "id", "role")
        names = " ".join(attributes[name] for name in told_by if attributes.get(name))
        if tag in _CONTAINERS:
            label = ".".join([tag, *sorted(re.sub(r"\d+", "0", names).lower().split())])
            path = f"{path}>{label}" if path else label
        if skipped == _HEADINGS_ONLY and tag in _HEADINGS:
            skipped = _SHOWN
        if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or _UNSEEN.search(attributes.get("style", "")):
            skipped = _SKIPPED
        elif tag in _BOILERPLATE_TAGS and skipped != _SKIPPED:
            skipped = _HEADINGS_ONLY if tag == "header" and any(t == "article" for t, *_ in stack) else _SKIPPED
        if tag not in ("html", "body") and _BOILERPLATE_NAMES.search(names):
            in_article = any(t in ("article", "main") for t, *_ in stack) and _may_be_subject(names)
            if tag not in _INLINE:
                named.append((owner, not any(_BOILERPLATE_NAMES.fullmatch(name) for name in names.split()), in_article))
                owner = len(named) - 1
            elif not in_article:
                skipped = _SKIPPED
        elif tag in ("h1", "main", "article") and not skipped:
            articles.add(owner)
        stack.append((tag, path, skipped, owner))
    flush()
    kept = _layout(blocks, owners, named, articles)
    return [block for block, owner in zip(blocks, owners) if owner in kept]


def _layout(blocks: list[tuple[str, str, int]], owners: list[int], named: list[tuple[int, bool, bool]], articles: set[int]) -> set[int]:
    """The elements named like boilerplate that hold most of the page's unlinked text, and those
    around them. One without a heading or article counts only if next to nothing is outside it:
    long comments do not replace a short article. Parts of the article stay with what is around them."""
    plain, balance = [0] * len(named), [0] * len(named)
    for (_, text, links), owner in zip(blocks, owners):
        plain[owner] += max(0, len(text) - 2 * links)
        balance[owner] += len(text) - 2 * links
    kept = {0}

    def keep_parts() -> int:
        """Keep parts of the article whose surroundings are kept; returns the length of their text."""
        added = 0
        for i, (around, _, part) in enumerate(named):
            if part and i not in kept and around in kept and balance[i] > 0:
                kept.add(i)
                added += plain[i]
        return added

    outside = plain[0] + keep_parts()
    for owner in sorted(range(1, len(named)), key=lambda i: (i not in articles, -plain[i])):
        if owner not in kept and plain[owner] > outside and (owner in articles or named[owner][1] and plain[owner] > 50 * outside):
            outside += plain[owner]
            while owner not in kept:
                kept.add(owner)
                owner = named[owner][0]
    keep_parts()
    return kept


def best_container(blocks: list[tuple[str, str, int]]) -> str | None:
    """The path with the highest score: unlinked text counts in full for the container that holds
    it and half as much at every level above. It is widened to the rest of its article."""
    scores: dict[str, float] = defaultdict(float)
    for path, text, links in blocks:
        value = max(0, len(text) - 2 * links)
        while path:
            scores[path] += value
            path, value = path.rpartition(">")[0], value / 2
    return widened(blocks, max(sorted(scores), key=scores.__getitem__)) if scores else None


def widened(blocks: list[tuple[str, str, int]], path: str) -> str:
    """The outermost container around ``path`` whose further blocks are mostly unlinked text, so
    that a title or lead beside the longest part of an article stays with it. A ``main`` element,
    or else an article, is never left, and the body is never taken: it holds the whole page."""
    parts = path.split(">")
    tags = [part.split(".")[0] for part in parts]
    top = next((tags.index(tag) + shift for tag, shift in (("main", 0), ("article", 0), ("body", 1)) if tag in tags), 0)
    for depth in range(len(parts) - 1, top, -1):
        outer = ">".join(parts[:depth])
        if sum(len(text) - 2 * links for at, text, links in blocks if _within(at, outer) and not _within(at, path)) > 0:
            path = outer
    return path


def _within(at: str, path: str) -> bool:
    return not path or at == path or at.startswith(path + ">")


def container_text(blocks: list[tuple[str, str, int]], paths: list[str] | None) -> str:
    """The blocks in the first of ``paths`` that the page has, else in its own best container, or
    all blocks of a page without containers."""
    for path in [*(() if paths is None else paths), best_container(blocks) or ""]:
        if any(_within(at, path) for at, _, _ in blocks):
            path = widened(blocks, path)
            return "\n".join(text for at, text, _ in blocks if _within(at, path))
    return ""


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the main text of ``html`` in a new column ``main_text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and hidden
    elements are left out. A block is one line with single spaces; character references are
    decoded. Null and empty pages give an empty text. Pages without a host in ``url`` vote
    together.
    """
    vote = F.pandas_udf(lambda htmls: pd.Series([best_container(page_blocks(h)) for h in htmls], dtype=object), "string")
    extract = F.pandas_udf(
        lambda htmls, paths: pd.Series([container_text(page_blocks(h), p) for h, p in zip(htmls, paths)], dtype=object),
        "string")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    votes = (pages.select(host.alias("__host"), vote(html).alias("path")).where("path is not null")
             .groupBy("__host", "path").agg(F.count("*").alias("votes")))
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("__host"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("rank"), "path")))
    winners = (votes.withColumn("share", share).where(F.col("share") >= MIN_VOTES)
               .groupBy("__host").agg(F.transform(ranked, lambda x: x["path"]).alias("__paths")))
    return (pages.withColumn("__host", host).join(materialize(winners, "host_paths"), "__host", "left")
            .withColumn("main_text", extract(html, "__paths")).drop("__host", "__paths"))
