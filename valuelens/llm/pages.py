"""The main text of web pages, by boosted trees over the nodes of each page.

No page comes with a marked text, so the trees learn from pages that say what their parts are: what lies in an article
is wanted, what lies in menus, footers and the like is not.  Each of these pages is also dressed with furniture that it
lacks, such as comments and notices.  The trees see sizes, depth, siblings and words of attributes.  A node is kept only
inside kept nodes; of all such choices the likeliest is taken.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SILENT = set("script style head title noscript template svg iframe object select textarea button".split())
_IN_HEAD = set("base head html link meta noscript script style template title".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_FURNITURE_TAGS = set("nav footer aside form menu dialog fieldset".split())
_CONTENT_TAGS = set("article main".split())
# Words in class, id and role that site builders use for what is not the text, and for what is.
_FURNITURE = set("ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments cookie cookies copyright "
                 "dialog disqus footer form header login menu modal nav navbar navigation newsletter notice outbrain pagination popup privacy "
                 "promo promoted promotion recommended related reply respond search share sharing sidebar signup social sponsor sponsored "
                 "subscribe taboola tags toolbar widget complementary contentinfo".split())
_CONTENT = set("article articlebody body content entry main maincontent post story text".split())
_WORDS = re.compile(r"[a-z]+")
_CLOSES_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())


class _Page(HTMLParser):
    """Block elements of a page with their numbers, and its runs of text with the node of each.

    ``silent`` holds the open elements whose text is not shown, with the number of blocks open around each.  Such an
    element ends with its parent if its own end tag is missing, and a head with the first thing that cannot be in one.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marks = ["#page"], [0], [(0, 0, 0, 0)]
        self.open, self.blocks, self.parts = [(0, "#page")], [], []
        self.silent: list[tuple[str, int]] = []
        self.links = 0
        self.linked: dict[int, int] = {}

    def _flush(self):
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((self.open[-1][0], text))

    def _end_head(self):
        if self.silent and self.silent[-1][0] == "head":
            self.silent.pop()

    def handle_starttag(self, tag, attrs):
        if tag == "body" and self.silent and self.silent[0][0] == "head":
            self.silent = []
        elif tag not in _IN_HEAD:
            self._end_head()
        if tag in _SILENT:
            self.silent.append((tag, len(self.open)))
            return
        if tag in _INLINE:
            self.links += tag == "a"
            if tag in ("br", "img"):
                self.parts.append(" ")
            return
        self._flush()
        # What lies in a button or the like does not end the paragraph or list item around it.
        if not self.silent or self.silent[-1][1] < len(self.open):
            if tag in _CLOSES_P and self.open[-1][1] == "p":
                self.open.pop()
            if tag == "li" and self.open[-1][1] == "li":
                self.open.pop()
        if tag in _VOID:
            return
        words = set(_WORDS.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))).lower()))
        inside = any(t in _CONTENT_TAGS for _, t in self.open)
        self.tags.append(tag)
        self.parents.append(self.open[-1][0])
        self.marks.append((len(words & _FURNITURE), len(words & _CONTENT), tag in _FURNITURE_TAGS or tag == "header" and not inside, tag in _CONTENT_TAGS))
        self.open.append((len(self.tags) - 1, tag))

    def handle_endtag(self, tag):
        if tag in _SILENT:
            if any(t == tag for t, _ in self.silent):
                while self.silent.pop()[0] != tag:
                    pass
        elif tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
        elif any(t == tag for _, t in self.open[1:]):
            self._flush()
            while self.open.pop()[1] != tag:
                pass
            while self.silent and self.silent[-1][1] > len(self.open):
                self.silent.pop()

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked[self.open[-1][0]] = self.linked.get(self.open[-1][0], 0) + len(data)


def read_page(html: str) -> tuple[np.ndarray, np.ndarray, list[tuple[int, str]]]:
    """(parent of each node, features of each node, blocks of text with their node); node 0 is the page itself."""
    page = _Page()
    page.feed(html)
    page.close()
    page._flush()
    n = len(page.tags)
    parents, marks = np.array(page.parents), np.array(page.marks, float)
    chars, linked, below, depth, place = np.zeros(n), np.zeros(n), np.ones(n), np.zeros(n), np.zeros(n)
    for node, text in page.blocks:
        chars[node] += len(text)
    for node, size in page.linked.items():
        linked[node] += size
    children = np.zeros(n)
    for k in range(1, n):
        depth[k] = depth[parents[k]] + 1
        place[k] = children[parents[k]]
        children[parents[k]] += 1
    for k in range(n - 1, 0, -1):
        for x in (chars, linked, below):
            x[parents[k]] += x[k]
    features = np.column_stack([marks, np.log1p(chars), linked / np.maximum(chars, 1), np.log1p(chars / below), depth, place,
                                children[parents], chars / max(chars[0], 1), np.array([t in ("p", "h1", "h2", "h3", "pre", "blockquote") for t in page.tags])])
    return parents, features, page.blocks


# Made-up site furniture; the words of each are drawn from the page that it is put into.
_DRESSING = ('<aside class="sidebar"><p>{0}</p><p>{1}</p></aside>', '<div class="comments"><p>{0}</p><div class="comment"><p>{1}</p></div></div>',
             '<div id="cookie-notice"><p>{0}</p></div>', '<form class="newsletter"><p>{0}</p><label>{1}</label></form>',
             '<div class="related"><ul><li><a href="#">{0}</a></li><li><a href="#">{1}</a></li></ul></div>')


def _examples(html: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a page's nodes and whether each is wanted, for a page that marks its article."""
    parents, x, blocks = read_page(html)
    wanted, known = np.zeros(len(x), bool), np.zeros(len(x), bool)
    above = np.zeros(len(x), bool)
    for k in range(1, len(x)):
        p = parents[k]
        bad = x[k, 0] > 0 or x[k, 2] > 0 or (known[p] and not wanted[p] and not above[p])
        wanted[k] = not bad and (x[k, 3] > 0 or wanted[p])
        known[k] = bad or wanted[k]
    for k in range(len(x) - 1, 0, -1):
        above[parents[k]] |= wanted[k] or above[k]
    wanted |= above & ~(x[:, 0] > 0) & ~(x[:, 2] > 0)
    return x[known | wanted], wanted[known | wanted]


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> list:
    """Gradient-boosted trees for log odds: each is (features, cuts, leaves) of a full binary tree."""
    model, total = [], np.zeros(len(y))
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1])) for f in range(x.shape[1])]
    above = [x[:, f][:, None] > cuts[f] for f in range(x.shape[1])]
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        at, features, limits = np.zeros(len(y), int), [], []
        for level in range(depth):
            for node in range(1 << level):
                here = at == node
                best = (-1.0, 0, np.inf)
                G, H = g[here].sum(), h[here].sum()
                for f in range(x.shape[1]):
                    gr, hr = g[here] @ above[f][here], h[here] @ above[f][here]
                    gain = gr ** 2 / (hr + 1) + (G - gr) ** 2 / (H - hr + 1) - G ** 2 / (H + 1)
                    k = int(gain.argmax())
                    if gain[k] > best[0] + 1e-9:
                        best = (gain[k], f, cuts[f][k])
                features.append(best[1])
                limits.append(best[2])
            first = (1 << level) - 1
            at = 2 * at + (x[np.arange(len(y)), np.array(features)[first + at]] > np.array(limits)[first + at])
        leaves = rate * np.bincount(at, g, 1 << depth) / (np.bincount(at, h, 1 << depth) + 1)
        total += leaves[at]
        model.append((np.array(features), np.array(limits), leaves))
    return model


def log_odds(model: list, x: np.ndarray) -> np.ndarray:
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for features, limits, leaves in model:
        at = np.zeros(len(x), int)
        while at.size and at[0] < len(features):
            at = 2 * at + 1 + (x[rows, features[at]] > limits[at])
        total += leaves[at - len(features)] if at.size else 0
    return total


def kept_nodes(parents: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which every kept node lies in a kept one; the page itself is always kept."""
    worth = odds.copy()
    worth[0] = 0
    for k in range(len(parents) - 1, 0, -1):
        worth[parents[k]] += max(worth[k], 0)
    keep = worth > 0
    keep[0] = True
    for k in range(1, len(parents)):
        keep[k] &= keep[parents[k]]
    return keep


def train_extraction(pages: DataFrame, sample_pages: int = 600) -> list:
    """Trees fitted on the ``sample_pages`` pages with the smallest hashes that mark an article or main part."""
    rows = (pages.where(r"html rlike '(?i)<(article|main)\\b'").select("html", F.xxhash64("html").alias("h")).orderBy("h", "html")
            .limit(sample_pages).collect())
    xs, ys = [], []
    for k, r in enumerate(rows):
        words = re.sub(r"<[^>]*>", " ", r.html).split()
        said = [" ".join(words[a:a + 5 + 9 * (k % 5)]) for a in (len(words) // 3, len(words) // 2)]
        extra = _DRESSING[k % len(_DRESSING)].format(*(s.replace("<", "") for s in said))
        for html in (r.html, re.sub(r"(?i)</(article|main)>", lambda m: extra + m[0], r.html, count=1), re.sub(r"(?i)<body[^>]*>", lambda m: m[0] + extra, r.html, count=1)):
            x, y = _examples(html)
            xs.append(x)
            ys.append(y)
    return boost(np.concatenate(xs), np.concatenate(ys).astype(float)) if xs else []


def extract_text(pages: DataFrame, model: list) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of each row of ``pages`` (page_id, url, html), blocks apart by a blank line.

    White space inside a block is one space and character references are decoded.  A null or empty page, and one without
    a wanted block, gives an empty text.  Without a model everything visible is kept.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                read = [read_page(h.as_py() or "") for h in part.column(2)]
                odds = log_odds(model, np.concatenate([x for _, x, _ in read])) if model else np.ones(sum(len(p) for p, *_ in read))
                texts, at = [], 0
                for parents, _, blocks in read:
                    keep = kept_nodes(parents, odds[at:at + len(parents)])
                    keep[0] = not model or not keep[1:].any()
                    at += len(parents)
                    texts.append("\n\n".join(t for node, t in blocks if keep[node]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))
