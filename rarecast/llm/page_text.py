"""Main text of web pages by a tree-structured graphical model over the DOM.

Every block-level element is a node that is content or not.  What a node looks
like (its tag, what its names say, the length, links and sentences of its own
text) depends on its label, and its label depends on its parent's.  Sum-product
messages, first from the leaves to the root and then back, give every node's
probability to be content given the whole page, and the text of the probable
ones is the result.

The potentials are counted on labelled pages: pages whose markup itself names
one main part (``<article>`` or ``<main>``).  Every such page counts twice, as
it is and with the telling tags made plain ``<div>``, so that the model also
reads pages without them.

Defined cases: null or empty HTML, and pages without content, give an empty
text; markup that is never closed ends with its parent, except scripts and the
like, which hold anything up to their own end tag; repeated rows give equal
results; without any labelled page the built-in pseudo-counts decide.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that the model is fitted on, drawn by a hash: about so many, or all if there are fewer.
TRAINING_PAGES = 1000

#: Elements that never hold readable text; those in ``RAW`` hold no markup either and end at their own end tag only.
SKIPPED = frozenset("template noscript select button svg object canvas".split())
RAW = frozenset("script style textarea iframe title".split())
#: Start tags that can't stand in a drawing and end it, and the parts of a drawing where they can.
ENDS_SVG = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
                     "ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
HTML_IN_SVG = frozenset("foreignobject desc title".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A start tag on the left ends open elements on the right.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
        "th": {"td", "th", "p"}}
SCOPES = frozenset("ul ol dl table article main section div nav aside footer header body".split())
BOILERPLATE = re.compile(r"(?i)\b(nav|navigation|menu|breadcrumbs?|header|footer|aside|sidebar|widget|ads?|advert\w*|sponsor\w*|promo\w*|banner|"
                         r"cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|form|search|share|social|related|recommended|"
                         r"comments?|replies|reply|disqus|copyright|toolbar|pagination|pager)\b")
CONTENT = re.compile(r"(?i)\b(article|main|content|post|entry|story)\b")
MAIN_TAGS, PLAIN_TAGS = frozenset(("article", "main")), frozenset("article main nav aside footer header section".split())

_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(sorted(SKIPPED | RAW))})(?=[\s/>])[^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
                    r"|</?[a-zA-Z][^>]*+>|<[!?/][^>]*+>", re.S | re.I)
#: A title without an end tag ends with the head.
_RAW_ENDS = {tag: re.compile(rf"</{tag}\s*>" + (r"|(?=</head\b|<body\b)" if tag == "title" else ""), re.I) for tag in RAW}
_NAMES = re.compile(r"""(?i)\b(?:id|class|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_WORD_EDGE = re.compile(r"[-_]|(?<=[a-z])(?=[A-Z])")


class Page:
    """The block elements of a page in page order, and its text blocks."""

    def __init__(self, source: str):
        self.parents, self.tags, self.names = [-1], ["page"], [""]
        #: (node, text, characters of links) in page order.
        self.blocks: list[tuple[int, str, int]] = []
        self._stack, self._parts, self._links, self._in_link = [0], [], 0, False
        #: Open elements from a skipped one on, each with whether it is part of a drawing, and their count by tag.
        self._skipped: list[tuple[str, bool]] = []
        self._in_skipped, self._inline = Counter(), Counter()
        # no tag ends behind the last ">", so none is looked for; a comment that begins there hides the rest
        last = source.rfind(">") + 1
        hidden = source.find("<!--", last)
        source = source[:hidden] if hidden >= 0 else source
        end, token = 0, _TOKEN.search(source, 0, last)
        while token:
            if token.start() > end:
                self._text(source[end:token.start()])
            end = token.end()
            if end == last and token[0].startswith("<!--") and not token[0].endswith("-->"):
                end = len(source)
            tag = (token[1] or token[3] or "").lower()
            if tag in RAW and token[1] and not (self._skipped and self._skipped[-1][1]):
                close = _RAW_ENDS[tag].search(source, end)
                end = close.end() if close else len(source)
            elif tag and not (self._skipped and self._skip(tag, token[2], token[0].endswith("/>"))):
                if token[1]:
                    if not (tag == "svg" and token[0].endswith("/>")):
                        self._push_skipped(tag, tag == "svg")
                elif tag == "a":
                    self._in_link = not token[2]
                elif tag == "br":
                    self._parts.append(" ")
                elif tag not in INLINE and tag not in SKIPPED and tag != "head":
                    self._close() if tag in VOID else self._end(tag) if token[2] else self._start(tag, token[4])
                if tag in INLINE:
                    self._inline[tag] = max(self._inline[tag] - 1, 0) if token[2] else self._inline[tag] + 1
            token = _TOKEN.search(source, end, last)
        self._text(source[end:])
        self._close()

    def _push_skipped(self, tag: str, drawing: bool) -> None:
        self._skipped.append((tag, drawing))
        self._in_skipped[tag] += 1

    def _pop_skipped(self, tag: str) -> None:
        """Close the innermost ``tag`` below a skipped element, or that element, and all that is open in it."""
        last = None
        while last != tag:
            last = self._skipped.pop()[0]
            self._in_skipped[last] -= 1

    def _skip(self, tag: str, end: str, closed: bool) -> bool:
        """Follow a tag below a skipped element; False if it ends that element by standing outside."""
        if end and self._in_skipped[tag]:
            self._pop_skipped(tag)
            return True
        if tag in ("head", "body") or end and (self._depth(tag) or self._inline[tag]):
            self._skipped.clear()
            self._in_skipped.clear()
        elif not end:
            if self._skipped[-1][1] and tag in ENDS_SVG:
                self._pop_skipped("svg")
            elif tag in ("button", "select") and self._in_skipped[tag]:  # neither holds another of its kind
                self._pop_skipped(tag)
            if self._skipped:
                drawing = self._skipped[-1][1]
                if tag not in VOID and not (closed and (drawing or tag == "svg")):
                    self._push_skipped(tag, tag == "svg" or drawing and tag not in HTML_IN_SVG)
        return bool(self._skipped)

    def _text(self, text: str) -> None:
        if self._skipped:
            return
        self._parts.append(text)
        if self._in_link:
            self._links += len(text)

    def _close(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split()) if self._parts else ""
        if text:
            self.blocks.append((self._stack[-1], text, self._links))
        self._parts, self._links = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        self._close()
        ends = ENDS.get(tag, {"p"})
        while self.tags[self._stack[-1]] in ends:
            self._stack.pop()
        self.parents.append(self._stack[-1])
        self.tags.append(tag)
        names = " ".join(_NAMES.findall(attributes)) if "=" in attributes else ""
        self.names.append(_WORD_EDGE.sub(" ", names))
        self._stack.append(len(self.tags) - 1)

    def _end(self, tag: str) -> None:
        self._close()
        depth = self._depth(tag)
        if depth:
            del self._stack[depth:]

    def _depth(self, tag: str) -> int:
        """Where the element that an end tag closes lies on the stack; 0 if it has no start in this part of the page."""
        for depth in range(len(self._stack) - 1, 0, -1):
            open_tag = self.tags[self._stack[depth]]
            if open_tag == tag:
                return depth
            if open_tag in SCOPES and tag not in SCOPES:
                break
        return 0

    def features(self, plain: bool = False) -> list[list[str]]:
        """What every node shows; ``plain`` hides the tags that tell a page's parts."""
        size, links, stops = ([0] * len(self.tags) for _ in range(3))
        for node, text, linked in self.blocks:
            size[node] += len(text)
            links[node] += linked
            stops[node] += text[-1] in ".!?…»\"”"
        out = []
        for tag, names, n, linked, stop in zip(self.tags, self.names, size, links, stops):
            if plain and tag in PLAIN_TAGS:
                tag, names = "div", ""
            if tag in ("page", "html", "body"):
                tag = "root"
            said = f"{tag} {names}"
            kind = "boilerplate" if BOILERPLATE.search(said) else "content" if CONTENT.search(said) else "-"
            out.append([f"names={kind}", f"size={min(len(str(n)), 4) if n else 0}",
                        f"links={0 if not linked else 1 if 2 * linked < n else 2}", f"stop={min(stop, 1) if n else '-'}",
                        f"tag={tag if tag in _TAGS else 'other'}"])
        return out

    def labels(self) -> list[int] | None:
        """Content labels by the page's own markup; None if it doesn't name exactly one main part."""
        if sum(tag in MAIN_TAGS for tag in self.tags) != 1:
            return None
        out = [0] * len(self.tags)
        for i in range(1, len(out)):
            out[i] = int((self.tags[i] in MAIN_TAGS or out[self.parents[i]])
                         and not BOILERPLATE.search(f"{self.tags[i]} {self.names[i]}"))
        return out


_TAGS = frozenset("root div section article main nav aside footer header form p h1 h2 h3 h4 ul ol li table tr td th pre blockquote "
                  "figure figcaption dl dt dd address".split())
#: Count of everything unseen, and the exponent of each feature's potential, as features say partly the same.
SMOOTHING, FEATURE_WEIGHT = 2.0, 0.5
#: Counts every model starts from: (feature or parent label, label) to weight.
PSEUDO_COUNTS = {("names=boilerplate", 0): 50, ("names=boilerplate", 1): 0.5, ("names=content", 0): 5, ("names=content", 1): 20,
                 ("size=4", 1): 10, ("size=4", 0): 2, ("size=3", 1): 10, ("size=3", 0): 5, ("links=2", 0): 20, ("links=2", 1): 1,
                 ("parent=1", 1): 50, ("parent=1", 0): 2, ("parent=0", 0): 10, ("parent=0", 1): 5,
                 # below a parent that names itself boilerplate
                 ("below=1", 1): 5, ("below=1", 0): 5, ("below=0", 0): 1000, ("below=0", 1): 0}


class Model:
    """Log potentials of features and of parent and child labels."""

    def __init__(self, counts: dict[tuple[str, int], float]):
        total = Counter({key: SMOOTHING for key in {(f, y) for f, _ in [*counts, *PSEUDO_COUNTS] for y in (0, 1)}})
        total.update(PSEUDO_COUNTS)
        total.update(counts)
        sums = Counter()
        for (feature, label), n in total.items():
            sums[feature.split("=")[0], label] += n
        edges = np.array([[[total[f"{kind}={a}", b] for b in (0, 1)] for a in (0, 1)] for kind in ("parent", "below")], float)
        self.edges = (edges / edges.sum(2, keepdims=True)).tolist()
        self.shows = {f: tuple((total[f, y] / sums[f.split("=")[0], y]) ** FEATURE_WEIGHT for y in (0, 1)) for f, _ in total}

    def marginals(self, parents: list[int], features: list[list[str]]) -> list[float]:
        """Probability of every node to be content, by messages up and down the tree."""
        n, shows = len(parents), self.shows
        edges = [self.edges[_is_boilerplate(features[parent])] if i else self.edges[0] for i, parent in enumerate(parents)]
        own, up = [(1.0, 1.0)] * n, [(1.0, 1.0)] * n
        for i in range(n):
            a = b = 1.0
            for feature in features[i]:
                p, q = shows.get(feature, (1.0, 1.0))
                a, b = a * p, b * q
            own[i] = (a / (a + b), b / (a + b))
        for i in range(n - 1, 0, -1):  # children come after their parents
            a, b = own[i]
            edge = edges[i]
            p, q = edge[0][0] * a + edge[0][1] * b, edge[1][0] * a + edge[1][1] * b
            up[i] = (p / (p + q), q / (p + q))
            a, b = own[parents[i]]
            a, b = a * up[i][0], b * up[i][1]
            own[parents[i]] = (a / (a + b), b / (a + b))
        belief = own  # what is below a node and the node itself; the root is complete
        a, b = own[0]
        a, b = a * edges[0][0][0], b * edges[0][0][1]
        belief[0] = (a / (a + b), b / (a + b))
        for i in range(1, n):
            a, b = belief[parents[i]]
            a, b = a / max(up[i][0], 1e-300), b / max(up[i][1], 1e-300)  # the parent without this child
            edge = edges[i]
            p, q = a * edge[0][0] + b * edge[1][0], a * edge[0][1] + b * edge[1][1]
            a, b = own[i][0] * p, own[i][1] * q
            belief[i] = (a / (a + b), b / (a + b))
        return [b for _, b in belief]

    def extract(self, source: str | None) -> str:
        page = Page(source or "")
        if not page.blocks:
            return ""
        content = self.marginals(page.parents, page.features())
        return "\n\n".join(text for node, text, _ in page.blocks if content[node] > 0.5)


def _is_boilerplate(features: list[str]) -> bool:
    return features[0] == "names=boilerplate"


def page_counts(source: str) -> Counter:
    """Feature and label counts of one page; empty if its markup doesn't label it."""
    page, counts = Page(source), Counter()
    labels = page.labels()
    if labels:
        for features in (page.features(), page.features(plain=True)):
            for i, label in enumerate(labels):
                counts.update((feature, label) for feature in features[i])
                parent = page.parents[i]
                counts[f"{'below' if i and _is_boilerplate(features[parent]) else 'parent'}={labels[parent] if i else 0}", label] += 1
    return counts


def train(pages: DataFrame, html_column: str = "html", most: int = TRAINING_PAGES) -> Model:
    """Count the potentials on about ``most`` of ``pages``; the counts that reach the driver are of a fixed set."""
    filled = pages.select(pages[html_column].alias("html")).filter("html is not null")
    sample = filled.filter(F.pmod(F.xxhash64("html"), F.lit(max(filled.count(), 1))) < most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for source in batch.column(0).to_pylist():
                total.update(page_counts(source))
        yield pa.record_batch([pa.array([f for f, _ in total], pa.string()), pa.array([y for _, y in total], pa.int64()),
                               pa.array(list(total.values()), pa.int64())], names=["feature", "label", "n"])

    rows = (sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(count, "feature string, label long, n long").groupBy("feature", "label").agg(F.sum("n").alias("n")).collect())
    return Model({(r["feature"], r["label"]): r["n"] for r in rows})


def extract_main_text(pages: DataFrame, html_column: str = "html", name: str = "text", model: Model | None = None) -> DataFrame:
    """Add the main text of every page; without a ``model``, one is trained on the pages themselves."""
    model = model or train(pages, html_column)

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array((model.extract(source.as_py()) for source in sources), pa.string(), size=len(sources))

    return pages.withColumn(name, extract(pages[html_column]))
