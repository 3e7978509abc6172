"""Main text of web pages by wrapper induction.

The most common page shape of a host is its wrapper.  Every other shape of the
host is aligned with it and adds the slots that it has beyond it, by their path
of tags and names.  The texts found in each slot of the grown wrapper are
compared over all distinct pages: a text that nearly all of them have in a slot
is template, any other text there is content.  Slots whose tags or names mark them as menus, adverts,
comments and the like are never content.  If a layout marks its article, or the
main part around it, and most text is in there, the rest of the page is left
out; otherwise only slots made of links are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatline.llm.dom import Page, align, is_boilerplate, parse, slots_of
from vatline.llm.tables import stored

# A text is template if this share of at least so many distinct pages have it in the same slot.
CONSTANT_SHARE = 0.9
CONSTANT_PAGES = 5
LINK_SHARE = 0.5


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\w+://([^/?#]*)", 1))


@lru_cache(maxsize=10_000)
def _places(shape: str) -> tuple[list[bool], list[bool]]:
    """For every slot, whether names rule it out as content and whether it is in an article."""
    parents, names = slots_of(shape)
    excluded, in_article = [], []
    for parent, name in zip(parents, names):
        within = parent >= 0 and in_article[parent]
        heading = within and name.split()[0] == "header"
        excluded.append(parent >= 0 and excluded[parent] or is_boilerplate(name)
                        or name.split()[0] == "header" and not heading)
        in_article.append(within or name.split()[0] in ("article", "main"))
    return excluded, in_article


def _slot_texts(page: Page) -> dict[int, tuple[int, int, int]]:
    """Text hash, characters and characters in links of every slot with text that names do not rule out."""
    excluded, _ = _places(page.shape)
    found: dict[int, list] = {}
    for slot, text, in_link in page.texts:
        if not excluded[slot]:
            entry = found.setdefault(slot, [hashlib.blake2b(digest_size=8), 0, 0])
            entry[0].update(text.encode())
            entry[1] += len(text)
            entry[2] += len(text) * in_link
    return {s: (int.from_bytes(h.digest(), "little", signed=True), n, links) for s, (h, n, links) in found.items()}


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (host, html) to host, shape, a hash that copies of a page share, and the slots with their texts' hashes."""
    for batch in batches:
        out: dict[str, list] = {"host": [], "shape": [], "page": [], "slots": []}
        for host, source in zip(batch.column(0), batch.column(1)):
            page = parse(source.as_py() or "")
            found = _slot_texts(page)
            key = hashlib.blake2b(f"{page.shape}\n{found}".encode(), digest_size=8)
            out["host"].append(host.as_py())
            out["shape"].append(page.shape)
            out["page"].append(int.from_bytes(key.digest(), "little", signed=True))
            out["slots"].append([{"slot": s, "text": h, "chars": n, "linked": links} for s, (h, n, links) in found.items()])
        yield pa.RecordBatch.from_pydict(out, schema=_OUTLINE)


_SLOT = pa.struct([("slot", pa.int32()), ("text", pa.int64()), ("chars", pa.int64()), ("linked", pa.int64())])
_OUTLINE = pa.schema([("host", pa.string()), ("shape", pa.string()), ("page", pa.int64()), ("slots", pa.list_(_SLOT))])
_OUTLINE_DDL = ("host string, shape string, page long, "
                "slots array<struct<slot: int, text: long, chars: long, linked: long>>")


def content_slots(shape: str, linked: set[int], own: dict[int, int]) -> list[bool]:
    """Which slots may hold content, given those made of links and the characters outside links of each slot."""
    excluded, in_article = _places(shape)
    marked = sum(n for slot, n in own.items() if in_article[slot] and not excluded[slot])
    # An article with less text than stands around it is a teaser beside the real one.
    if 2 * marked <= sum(n for slot, n in own.items() if not excluded[slot] and (in_article[slot] or slot not in linked)):
        in_article = [True] * len(excluded)
    else:
        linked = set()
    return [inside and not out and slot not in linked for slot, (inside, out) in enumerate(zip(in_article, excluded))]


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (host, shape, partners, constant, linked) to the shape's content slots and the template text of each slot."""
    for batch in batches:
        keeps, templates = [], []
        for row in batch.select(["shape", "sizes", "partners", "constant", "linked"]).to_pylist():
            constant = {c["slot"]: c["text"] for c in row["constant"] or ()}
            linked = set(row["linked"] or ())
            own = {size["slot"]: size["own"] for size in row["sizes"] if size["slot"] is not None}
            keep = content_slots(row["shape"], {s for s, p in enumerate(row["partners"]) if p in linked}, own)
            template = [constant.get(p) for p in row["partners"]]
            # Pages that agree in all of their content are copies of one page, not a template without content.
            if not any(k and t is None for k, t in zip(keep[1:], template[1:])):
                template = [None] * len(keep)
            keeps.append(keep)
            templates.append(template)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array(keeps, pa.list_(pa.bool_())),
            pa.array(templates, pa.list_(pa.int64()))], names=["host", "shape", "keep", "template"])


def _grown_partners(shape: str, wrapper: str) -> list[int]:
    """For every slot its partner in the wrapper or, where it has none, a negative number that stands for its path."""
    paths: list[bytes] = []
    for parent, name in zip(*slots_of(shape)):
        above = paths[parent] if parent >= 0 else b""
        paths.append(hashlib.blake2b(above + name.encode(), digest_size=8).digest())
    return [partner if partner >= 0 else -1 - (int.from_bytes(path, "little") >> 1)
            for partner, path in zip(align(shape, wrapper), paths)]


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partners = [_grown_partners(a, b) for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield batch.append_column("partners", pa.array(partners, pa.list_(pa.int64())))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, shape, keep, template): for every page shape of a host, its content slots and the hash of each one's template text."""
    outlines = pages.select(_host(F.col("url")).alias("host"), "html").mapInArrow(_outline, _OUTLINE_DDL)
    # However often a page is copied, it says only once what its host's pages have in common.
    outlines = outlines.dropDuplicates(["host", "page"])
    # Counted first by text, then by slot: a host with very many pages is reduced before it meets.
    slots = outlines.select("host", "shape", F.explode_outer("slots").alias("s")).groupBy(
        "host", "shape", "s.slot", "s.text").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("s.chars").alias("chars"), F.sum("s.linked").alias("linked"))
    slots = stored(slots, "page-slots")
    shapes = (
        slots.groupBy("host", "shape", "slot").agg(F.sum("pages").alias("pages"), F.sum(F.col("chars") - F.col("linked")).alias("own"))
        .groupBy("host", "shape").agg(F.sum("pages").alias("n"), F.collect_list(F.struct("slot", "own")).alias("sizes"))
    )
    wrappers = shapes.groupBy("host").agg(F.max(F.struct("n", "shape")).getField("shape").alias("wrapper"))
    aligned = shapes.join(wrappers, "host").select("host", "shape", "wrapper", "sizes").mapInArrow(
        _partners, "host string, shape string, wrapper string, sizes array<struct<slot: int, own: long>>, partners array<long>")
    texts = slots.join(aligned, ["host", "shape"]).select(
        "host", F.get("partners", F.col("slot")).alias("slot"), "text", "pages", "chars", "linked").where("slot IS NOT NULL")
    verdicts = (
        texts.groupBy("host", "slot", "text").agg(*[F.sum(c).alias(c) for c in ("pages", "chars", "linked")])
        .groupBy("host", "slot").agg(F.sum("pages").alias("pages"), F.max(F.struct("pages", "text")).alias("same"),
                                     F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
        .groupBy("host").agg(
            F.collect_list(F.when(
                (F.col("pages") >= CONSTANT_PAGES) & (F.col("same.pages") >= CONSTANT_SHARE * F.col("pages")),
                F.struct("slot", "same.text"))).alias("constant"),
            F.collect_list(F.when(F.col("linked") > LINK_SHARE * F.col("chars"), F.col("slot"))).alias("linked"))
    )
    return aligned.join(verdicts, "host", "left").select("host", "shape", "sizes", "partners", "constant", "linked").mapInArrow(
        _plans, "host string, shape string, keep array<boolean>, template array<long>")


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (page_id, url, host, html) with the shape, the texts, each led by its slot's number, and every slot's text hash."""
    for batch in batches:
        pages = [parse(source.as_py() or "") for source in batch.column(3)]
        hashes = []
        for page in pages:
            found = _slot_texts(page)
            hashes.append([found[slot][0] if slot in found else None for slot in range(max(found, default=-1) + 1)])
        yield pa.RecordBatch.from_arrays([
            *batch.columns[:3], pa.array([p.shape for p in pages], pa.string()),
            pa.array([[{"slot": slot, "text": text} for slot, text, _ in p.texts] for p in pages], _TEXTS),
            pa.array(hashes, pa.list_(pa.int64())),
        ], names=["page_id", "url", "host", "shape", "texts", "hashes"])


_TEXTS = pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string())]))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page.

    White space inside a block becomes one space and blocks are joined by one
    space in page order.  A page without content (null, empty, only template)
    has an empty text.  Pages without a url are treated as one host.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    parsed = pages.select("page_id", "url", _host(F.col("url")).alias("host"), "html").mapInArrow(
        _shapes, f"page_id {id_type}, url string, host string, shape string, "
                 "texts array<struct<slot: int, text: string>>, hashes array<long>")
    kept = F.filter("texts", lambda t: F.get("keep", t["slot"]) & ~F.get("template", t["slot"]).eqNullSafe(
        F.get("hashes", t["slot"])))
    text = F.array_join(F.transform(kept, lambda t: t["text"]), " ")
    # Written, so that Spark knows how small it is and need not deal out the pages of a large host by name.
    wrappers = stored(host_wrappers(pages), "wrappers")
    return parsed.join(wrappers, ["host", "shape"], "left").select(
        "page_id", "url", F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
