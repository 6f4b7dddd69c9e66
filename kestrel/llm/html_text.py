"""Extract the main text of web pages with templates and wrappers learned for each host.

Over all different pages of a host Spark counts how many hold each node path, and
how many hold each text there.  A text that ``TEMPLATE_SHARE`` of the pages with its
path hold belongs to the host's *template*, if ``PATH_SHARE`` of the host's pages have
the path, so that a passage in a few articles stays.

Pages whose text lies on the same path have the same *layout*.  Up to ``REFERENCES``
different pages of a layout are aligned pairwise by simple tree matching; nodes whose
text is not the same in all of them are slots.  The layout's *wrapper* is the path to
the innermost container that holds nearly all slot text.  A page's text is what its
node at that path holds, without elements that are no article text by their tag, class
or id, and without template texts.  If these are most of the text, the host's pages
are copies of each other, and nothing is left out.

A page whose layout has no wrapper uses its largest ``article`` or ``main`` element,
or else its body.  Null and empty pages give an empty text.  Character references are
decoded, white space inside a block becomes one space, and blocks are joined by an
empty line.
"""

from __future__ import annotations

import html
import json
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.text import slices, with_columns, written

REFERENCES = 8
#: Stand for a page's host and its wrapper beside the caller's columns.
_HOST, _WRAPPER = "_host_of_the_page", "_wrapper_of_the_host"
TEMPLATE_SHARE, PATH_SHARE = 0.9, 0.1
#: Share of the slot text that a container must hold to be entered.
MAIN_SHARE = 0.9

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""",
    re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"\s+")

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter "
    "output progress q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open element of the same group.
CLOSED_BY_NEXT = {"li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "li"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "#root"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements, and names in a class, id or role, that mark what is no article text.
SIDE_TAGS = set("nav footer aside form button select dialog menu head object video audio canvas".split())
SIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent disqus dialog footer masthead menu nav navbar "
    "navigation newsletter notice notices popup promo promoted related replies respond search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)


@dataclass
class Node:
    """A block element: its tag with class words, and text blocks and nodes in order."""

    tag: str
    label: str
    side: bool
    parts: list[str | Node] = field(default_factory=list)
    #: Hash of the labels from the root on.
    path: int = 0

    def nodes(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]

    def placed(self) -> Iterator[tuple[int, str]]:
        """Path and text of the node's blocks and, in page order, of all below it but side elements."""
        stack = [(self.path, iter(self.parts))]
        while stack:
            path, parts = stack[-1]
            part = next(parts, None)
            if part is None:
                stack.pop()
            elif isinstance(part, str):
                yield path, part
            elif not part.side:
                stack.append((part.path, iter(part.parts)))

    def blocks(self) -> Iterator[str]:
        """The texts of ``placed``."""
        return (text for _, text in self.placed())


def _code(path: int, text: str) -> int:
    """A 64-bit hash of ``text`` at ``path``, the same on every machine; never 0."""
    digest = blake2b(struct.pack("<q", path) + text.encode("utf-8", "replace"), digest_size=8)
    return int.from_bytes(digest.digest(), "little", signed=True) or 1


def parse(page: str) -> Node:
    """The tree of a page's block elements; unclosed elements end with their parent."""
    root = Node("#root", "#root", False)
    open_nodes, text, at = [root], [], 0
    made: list[tuple[Node, Node]] = []

    def end_block() -> None:
        block = SPACE.sub(" ", html.unescape("".join(text))).strip()
        if block:
            open_nodes[-1].parts.append(block)
        text.clear()

    def close(tags: set[str], within: set[str]) -> None:
        for k in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[k].tag in tags:
                del open_nodes[k:]
                return
            if open_nodes[k].tag in within:
                return

    while found := TAG.search(page, at):
        text.append(page[at : found.start()])
        at = found.end()
        ending, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in RAW and not ending:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in INLINE and not _is_side(tag, attributes):
            text.append(" " if tag == "br" else "")
            continue
        if tag in INLINE and ending:
            end_block()
            close({tag}, CONTAINERS)
            continue
        end_block()
        if ending:
            close({tag}, set())
            continue
        close({"p"}, CONTAINERS)
        if tag in CLOSED_BY_NEXT:
            group = CLOSED_BY_NEXT[tag]
            close({t for t, g in CLOSED_BY_NEXT.items() if g == group}, {"ul", "ol", "dl", "table"})
        if tag not in VOID and not attributes.endswith("/"):
            node = Node(tag, _label(tag, attributes), _is_side(tag, attributes))
            if tag == "header" and not any(n.tag in ("article", "main") for n in open_nodes):
                node.side = True
            node.path = _code(open_nodes[-1].path, node.label)
            made.append((node, open_nodes[-1]))
            open_nodes[-1].parts.append(node)
            open_nodes.append(node)
    text.append(page[at:])
    end_block()
    _keep_main(root, made)
    return root


def _names(attributes: str | None) -> list[str]:
    return [a or b or c for a, b, c in NAMED.findall(attributes or "")]


def _label(tag: str, attributes: str | None) -> str:
    return " ".join([tag, *(re.sub(r"\d+", "0", name) for name in _names(attributes))])


def _is_side(tag: str, attributes: str | None) -> bool:
    if tag in ("html", "body", "article", "main"):
        return False
    if tag in SIDE_TAGS:
        return True
    names = [word for name in _names(attributes) for word in name.lower().split()]
    return tag not in HEADINGS and any(SIDE_NAMES.issuperset(re.split("[_-]+", n)) for n in names)


def _keep_main(root: Node, made: list[tuple[Node, Node]]) -> None:
    """Unmark side elements around the main text; ``made`` has nodes and parents in page order.

    That is what holds ``main``.  On pages with no article elsewhere it is also what
    holds an article, or most of the text by its name or as a form.
    """
    if not any(node.side for node, _ in made):
        return
    size = {id(node): sum(len(p) for p in node.parts if isinstance(p, str)) for node, _ in made}
    size[id(root)] = sum(len(part) for part in root.parts if isinstance(part, str))
    inside: dict[int, set[str]] = {}
    for node, parent in reversed(made):
        if node.tag not in SIDE_TAGS or node.tag == "form":
            size[id(parent)] += size[id(node)]
        held = inside.get(id(node), set()) | {node.tag} & {"article", "main"}
        if held:
            inside[id(parent)] = inside.get(id(parent), set()) | held
    shown, plain = {id(root)}, False
    for node, parent in made:
        if id(parent) in shown and not node.side:
            shown.add(id(node))
            plain = plain or node.tag in ("article", "main")
    for node, _ in made:
        most = (node.tag not in SIDE_TAGS or node.tag == "form") and 2 * size[id(node)] > size[id(root)]
        held = inside.get(id(node), set())
        if node.side and ("main" in held or not plain and (held or most)):
            node.side = False


def _shapes(root: Node) -> dict[int, int]:
    """A hash of the labels in each node's subtree, by the node's id."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += node.nodes()
    shapes: dict[int, int] = {}
    for node in reversed(order):
        shapes[id(node)] = hash((node.label, *(shapes[id(child)] for child in node.nodes())))
    return shapes


def _aligned(left: list, right: list) -> list[tuple[int, int]]:
    """Places of a longest common subsequence, with equal ends taken off first.

    A row of the table of lengths is one number, with a bit for each place in ``right``
    where the length does not grow.  Only some rows are kept, and those between them made
    again when needed, so that lists of any length are aligned alike.
    """
    start, ends = 0, (len(left), len(right))
    while start < min(ends) and left[start] == right[start]:
        start += 1
    tail = 0
    while tail < min(ends) - start and left[-1 - tail] == right[-1 - tail]:
        tail += 1
    found = [(k, k) for k in range(start)] + [(ends[0] - k, ends[1] - k) for k in range(1, tail + 1)]
    a, b = left[start : ends[0] - tail], right[start : ends[1] - tail]
    if not a or not b:
        return found
    names = {x: k for k, x in enumerate(b)}
    backwards = np.array([names[x] for x in reversed(b)])
    everywhere = (1 << len(b)) - 1

    @lru_cache(1024)
    def held(x) -> int:
        return int.from_bytes(np.packbits(backwards == names.get(x, -1), bitorder="little").tobytes(), "little")

    def above(x, row: int) -> int:
        same = row & held(x)
        return (row + same | row - same) & everywhere

    def length(row: int, j: int) -> int:
        """Of the longest subsequence common to ``b`` from ``j`` on and the row's part of ``a``."""
        return len(b) - j - (row & everywhere >> j).bit_count()

    step = isqrt(len(a)) + 1
    row, kept = everywhere, {len(a): everywhere}
    for i in reversed(range(len(a))):
        row = above(a[i], row)
        if i % step == 0:
            kept[i] = row
    i = j = 0
    rows: dict[int, int] = {}
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            found.append((start + i, start + j))
            i, j = i + 1, j + 1
            continue
        if i + 1 not in rows or i not in rows:
            last = min(len(a), (i // step + 1) * step)
            rows = {last: kept[last]}
            for k in reversed(range(i, last)):
                rows[k] = above(a[k], rows[k + 1])
        if length(rows[i + 1], j) >= length(rows[i], j + 1):
            i += 1
        else:
            j += 1
    return found


def matched(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Tree matching: node pairs with equal labels, in order, under equal parents, and
    their number.

    Children whose whole subtrees look alike are aligned first, and between them
    those of equal labels, so pages that differ in few places take linear time.
    """
    shapes = _shapes(a) | _shapes(b)
    found, stack = [], [(a, b)] if a.label == b.label else []
    while stack:
        x, y = stack.pop()
        found.append((x, y))
        left, right = x.nodes(), y.nodes()
        alike = sorted(_aligned([shapes[id(n)] for n in left], [shapes[id(n)] for n in right]))
        i = j = 0
        for k, m in [*alike, (len(left), len(right))]:
            between = _aligned([n.label for n in left[i:k]], [n.label for n in right[j:m]])
            stack += [(left[i + p], right[j + q]) for p, q in between]
            if k < len(left) and m < len(right):
                stack.append((left[k], right[m]))
            i, j = k + 1, m + 1
    return len(found), found


def layout(root: Node) -> int:
    """Path of the innermost container, or article, that holds most of the text of each around it."""
    size: dict[int, int] = {}
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack += [child for child in node.nodes() if not child.side]
    for node in reversed(order):
        size[id(node)] = sum(len(p) if isinstance(p, str) else size.get(id(p), 0) for p in node.parts)
    node = root
    while node.tag not in ("article", "main"):
        inner = [c for c in node.nodes() if c.tag in CONTAINERS and 2 * size.get(id(c), 0) > size[id(node)]]
        if not inner:
            break
        node = inner[0]
    return node.path


def learn_wrapper(pages: list[str]) -> list[str] | None:
    """The path (labels from the root) to the main text of one layout's references."""
    trees = [parse(page) for page in dict.fromkeys(pages)]
    if len(trees) < 2:
        return None
    first = trees[0]
    same: dict[int, int] = {}
    for other in trees[1:]:
        for x, y in matched(first, other)[1]:
            own = [part for part in x.parts if isinstance(part, str)]
            if own and own == [part for part in y.parts if isinstance(part, str)]:
                same[id(x)] = same.get(id(x), 0) + 1
    fixed = {key for key, count in same.items() if count == len(trees) - 1}

    slot_text: dict[int, int] = {}
    order, stack = [], [first]
    while stack:
        order.append(stack.pop())
        stack += order[-1].nodes()
    for node in reversed(order):
        own = sum(len(part) for part in node.parts if isinstance(part, str)) * (id(node) not in fixed)
        slot_text[id(node)] = 0 if node.side else own + sum(slot_text[id(child)] for child in node.nodes())

    path, node = [], first
    while node.tag not in ("article", "main"):
        inner = [child for child in node.nodes() if child.tag in CONTAINERS]
        inner = [c for c in inner if slot_text[id(c)] >= MAIN_SHARE * max(1, slot_text[id(node)])]
        if not inner:
            break
        node = inner[0]
        path.append(node.label)
    return path


def main_text(page: str | None, wrapper: dict | None) -> str:
    """The article of ``page`` as blocks joined by an empty line.

    ``wrapper`` has the host's ``template`` (hashes) and the ``paths`` of its layouts.
    """
    root = parse(page or "")
    path = wrapper["paths"].get(str(layout(root))) if wrapper else None
    region = _follow(root, path) if path else None
    region = region or _largest(root, ("article", "main")) or root
    blocks = list(region.blocks())
    if wrapper and wrapper["template"]:
        own = [text for at, text in region.placed() if _code(at, text) not in wrapper["template"]]
        if 2 * sum(map(len, own)) >= sum(map(len, blocks)):
            blocks = own
    return "\n\n".join(blocks)


def _follow(node: Node, path: list[str]) -> Node | None:
    for label in path:
        inner = [child for child in node.nodes() if child.label == label]
        if not inner:
            return None
        node = max(inner, key=lambda n: sum(map(len, n.blocks()))) if len(inner) > 1 else inner[0]
    return node if path and any(True for _ in node.blocks()) else None


def _largest(root: Node, tags: tuple[str, ...]) -> Node | None:
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag in tags:
            found.append(node)
        elif not node.side:
            stack += node.nodes()
    return max(found, key=lambda n: sum(map(len, n.blocks())), default=None)


def host(url: F.Column) -> F.Column:
    """The host of ``url`` in lower case; an empty string if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))


def _page_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page: its layout, a digest of its texts, and the paths and texts it holds."""
    for batch in slices(batches, "html"):
        layouts, digests, nodes = [], [], []
        for page in batch.column("html").to_pylist():
            root = parse(page)
            held = {(path, _code(path, text)) for path, text in root.placed()}
            layouts.append(str(layout(root)))
            digests.append(_code(0, repr(sorted(held))))
            held |= {(path, 0) for path, _ in held}
            nodes.append([{"path": path, "code": code} for path, code in held])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("host"),
                batch.column("page_id"),
                pa.array(layouts, pa.string()),
                pa.array(digests, pa.int64()),
                pa.array(nodes, pa.list_(pa.struct({"path": pa.int64(), "code": pa.int64()}))),
            ],
            ["host", "page_id", "layout", "digest", "nodes"],
        )


def _templates(parsed: DataFrame) -> DataFrame:
    """host and template: hashes of the texts that nearly all its pages with their path hold."""
    sizes = parsed.select("host", "digest").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counts = written(
        parsed.select("host", "digest", F.explode("nodes").alias("node"))
        .select("host", "digest", "node.*")
        .distinct()
        .groupBy("host", "path", "code")
        .agg(F.count("*").alias("n"))
        .where("n > 1"),
        "page-nodes",
    )
    paths = counts.where("code = 0").select("host", "path", F.col("n").alias("with_path"))
    paths = paths.join(sizes, "host").where(F.col("with_path") >= PATH_SHARE * F.col("pages"))
    return (
        counts.where("code <> 0")
        .join(paths, ["host", "path"])
        .where(F.col("n") >= TEMPLATE_SHARE * F.col("with_path"))
        .groupBy("host")
        .agg(F.collect_set("code").alias("template"))
    )


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """host and wrapper (JSON: template, and paths by layout) of every host with two different pages."""
    id_type = pages.schema["page_id"].dataType.simpleString()
    named = pages.select(host(F.col("url")).alias("host"), "page_id", "html")
    parsed = written(
        named.where("host <> '' and html is not null").mapInArrow(
            _page_nodes,
            f"host string, page_id {id_type}, layout string, digest long, "
            "nodes array<struct<path:long,code:long>>",
        ),
        "parsed-pages",
    )
    drawn = Window.partitionBy("host", "layout").orderBy(F.xxhash64("page_id"), "page_id")
    chosen = (
        parsed.where("page_id is not null")
        .groupBy("host", "layout", "digest")
        .agg(F.min("page_id").alias("page_id"))
        .withColumn("place", F.row_number().over(drawn))
        .where(F.col("place") <= REFERENCES)
        .select("host", "layout", "page_id")
    )
    references = pages.select("page_id", "html").join(chosen, "page_id").where("html is not null")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("page_id").drop_duplicates("page_id")
        path = learn_wrapper(ordered["html"].tolist())
        return group[["host", "layout"]].iloc[:1].assign(path=[path])

    paths = (
        references.groupBy("host", "layout")
        .applyInPandas(learn, "host string, layout string, path array<string>")
        .where("size(path) > 0")
        .groupBy("host")
        .agg(F.map_from_entries(F.collect_list(F.struct("layout", "path"))).alias("paths"))
    )
    wrapper = F.to_json(
        F.struct(
            F.coalesce("template", F.array().cast("array<long>")).alias("template"),
            F.coalesce("paths", F.create_map().cast("map<string,array<string>>")).alias("paths"),
        )
    )
    return written(
        paths.join(_templates(parsed), "host", "full").select("host", wrapper.alias("wrapper")),
        "page-wrappers",
    )


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of each; a column of that name is replaced."""
    kept = pages.drop("text")
    names = kept.columns
    joined = kept.withColumn(_HOST, host(F.col("url"))).join(
        wrappers.withColumnRenamed("host", _HOST).withColumnRenamed("wrapper", _WRAPPER),
        _HOST,
        "left",
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, dict | None] = {None: None}
        for batch in slices(batches, "html"):
            texts = []
            for page, wrapper in zip(
                batch.column("html").to_pylist(), batch.column(_WRAPPER).to_pylist(), strict=True
            ):
                if wrapper not in known:
                    known = {None: None} if len(known) > 1000 else known
                    known[wrapper] = json.loads(wrapper)
                    known[wrapper]["template"] = set(known[wrapper]["template"])
                texts.append(main_text(page, known[wrapper]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(texts, pa.string())],
                [*names, "text"],
            )

    return joined.mapInArrow(extract, with_columns(kept.schema, "text string"))
