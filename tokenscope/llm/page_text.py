"""Main text of web pages by site style trees.

Pages of a host share their layout. Their document trees are merged into one style tree per
host, in which each node counts the shapes (numbers of text blocks) and the contents seen at
its place. Nodes that look and read the same on most pages have low entropy: they are notices,
slogans and menus, whatever their markup says. Such branches are cut from every page.

Markup with a known meaning needs no statistics. Menus, forms and the like are dropped while a
page is read, also where their text differs from page to page, as that of adverts does. What an
article element holds besides these stays, also if all articles of a host repeat it. So the tree judges what stands outside
of articles, and the text of an article doesn't depend on the other pages of its host. Copies of a page count once in the
tree, so a host full of copies doesn't lose its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenscope.llm.batches import bounded
from tokenscope.llm.page_blocks import Block, Element, page_blocks
from tokenscope.llm.tables import free_name, materialize, read
from tokenscope.llm.url_rules import address

LEAST_IMPORTANCE = 0.2   # mean of the entropies of shape and content, from 0 to 1
MOST_LINKED = 0.6        # share of a branch's text inside links beyond which it is a menu
_FIGURES = ("shape", "content", "chars", "link_chars")
_PAGE = pa.struct([
    ("digest", pa.int64()),
    ("blocks", pa.list_(pa.struct([("text", pa.string()), ("at", pa.int32())]))),
    ("nodes", pa.list_(pa.struct([("node", pa.int64()), ("above", pa.int32()), *((name, pa.int64()) for name in _FIGURES)])))])
_PAGE_TYPE = "struct<digest: long, blocks: array<struct<text: string, at: int>>, " \
    "nodes: array<struct<node: long, above: int, shape: long, content: long, chars: long, link_chars: long>>>"


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1


def page_summary(blocks: list[Block]) -> dict:
    """A page's blocks and its branches, each held once and after the one around it (``above``, -1 for none).

    Elements with one place in the style tree are one branch. Its ``content`` is the sum of the hashes of its blocks.
    """
    nodes: list[dict] = []
    places: dict[int, int] = {}

    def place(branch: Element | None) -> int:
        new = []
        while branch is not None and branch.node not in places:
            new.append(branch)
            branch = branch.above.branch
        at = -1 if branch is None else places[branch.node]
        for one in reversed(new):
            nodes.append({"node": one.node, "above": at} | dict.fromkeys(_FIGURES, 0))
            at = places[one.node] = len(nodes) - 1
        return at

    placed = []
    for block in blocks:
        at = place(block.branch)
        placed.append({"text": block.text, "at": at})
        if at >= 0:
            for name, value in zip(_FIGURES, (1, _hash(block.text), len(block.text), block.link_chars)):
                nodes[at][name] += value
    for node in reversed(nodes):
        node["content"] &= (1 << 63) - 1
        if node["above"] >= 0:
            for name in _FIGURES:
                nodes[node["above"]][name] += node[name]
    return {"digest": _hash("\n".join(b.text for b in blocks)), "blocks": placed, "nodes": nodes}


def text_without(page: dict, cut: list[int] | None) -> str:
    """The text of a page without the branches ``cut``. A page of which nothing would be left stays whole."""
    low, bad = set(cut or ()), []
    for node in page["nodes"] if low else ():
        bad.append(node["node"] in low or node["above"] >= 0 and bad[node["above"]])
    good = [b["text"] for b in page["blocks"] if not low or b["at"] < 0 or not bad[b["at"]]]
    return "\n".join(good or [b["text"] for b in page["blocks"]])


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """Hosts and nodes whose branches aren't main text, from ``host`` and ``page`` (digest and nodes). It takes two different pages to compare."""
    nodes = pages.where(F.size("page.nodes") > 0).groupBy("host", "page.digest").agg(F.first("page.nodes").alias("nodes")).select("host", F.inline("nodes"))
    information = lambda n: F.sum(n * F.log(n))
    contents = nodes.groupBy("host", "node", "shape", "content").agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
    shapes = contents.groupBy("host", "node", "shape").agg(
        F.sum("n").alias("n"), information(F.col("n")).alias("content"), F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
    tree = shapes.groupBy("host", "node").agg(
        F.sum("n").alias("pages"), F.sum("content").alias("content"), information(F.col("n")).alias("shape"), F.sum("chars").alias("chars"), F.sum("link_chars").alias("link_chars"))
    entropy = lambda known: 1 - F.try_divide(F.col(known), F.col("pages") * F.log("pages"))
    return tree.where("pages > 1").where(
        ((entropy("content") + entropy("shape")) / 2 < LEAST_IMPORTANCE) | (F.col("link_chars") > MOST_LINKED * F.col("chars"))).select("host", "node")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The rows of ``pages`` with ``text`` in place of the page's source: its blocks, joined by line feeds.

    Null, empty and text-free pages get an empty text, and pages without a readable url share one
    nameless host. Repeated rows get equal texts. A column named ``text`` is replaced. An empty table
    gives an empty table.
    """
    page, host, key, cut_nodes = (free_name(pages, n) for n in ("page", "host", "page_key", "cut_nodes"))
    kept = [c for c in pages.columns if c not in (html, "text")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, html, 1 << 22):
            found = pa.array([page_summary(page_blocks(x)) for x in batch[html].to_pylist()], _PAGE)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), found], [*kept, page])

    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField(page, T.DataType.fromDDL(_PAGE_TYPE))])
    parsed = pages.select(*kept, html).mapInArrow(parse, schema).withColumn(host, address(F.col(url))[0])
    parsed = materialize(parsed, "page-blocks")
    low = unimportant_nodes(parsed.select(F.col(host).alias("host"), F.col(page).alias("page")))
    own = F.col(f"{page}.digest")
    found = parsed.select(F.col(host).alias("host"), own.alias(key), F.explode(F.col(f"{page}.nodes.node")).alias("node")).distinct()
    # Written down, so that its real size decides whether the pages have to be shuffled to meet it.
    cut = materialize(found.join(low, ["host", "node"]).groupBy(F.col("host").alias(host), key).agg(F.collect_set("node").alias(cut_nodes)), "cut-branches")
    judged = parsed.withColumn(key, own).join(cut, [host, key], "left").select(*kept, page, cut_nodes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_without(*x) for x in zip(batch[page].to_pylist(), batch[cut_nodes].to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    return judged.mapInArrow(write, T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType())]))


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
