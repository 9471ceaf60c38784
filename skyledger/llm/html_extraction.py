"""Extract the main text of web pages using wrapper induction.

Each page is parsed once, within its input partition, into a simplified DOM tree and text blocks. A host's most common
tree is its wrapper. Each of the host's trees is aligned with the wrapper by simple tree matching, which assigns every
block to a slot. Counts across all pages then classify the slots: text that is constant in its slot is site template,
and text that varies is content. Ads and comments also vary, so blocks that the markup identifies as boilerplate are
dropped too. HTML is never shuffled, and text is shuffled only for hosts that have a template.
"""

import functools
import json

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import dom
from skyledger.llm.batches import Batches, limit_arrow_batch_size, split_batches
from skyledger.llm.columns import null_to_empty
from skyledger.llm.joins import bloom_filter_join
from skyledger.operators.joins import join_dimension
from skyledger.sources.scratch import materialize, materialize_with_count

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# Thresholds for classifying a text as template: (minimum distinct pages, fraction of the host's pages to exceed).
# They are stricter inside an <article>, where near-duplicates of one article would otherwise be mistaken for template.
_EVIDENCE = (2, 0.5)
_EVIDENCE_IN_ARTICLE = (5, 0.9)

_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "text_hash": pa.int64(), "leaf": pa.int32()})
)
_PARSED_PAGE_SCHEMA = (
    "page_id long, url string, host string, shape string, landmark int, "
    "blocks array<struct<text: string, text_hash: long, leaf: int>>"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` from ``html``, and text length in code points (``n_chars``).

    Blocks are joined in page order with a single space. Extraction is limited to the article landmark if there is one,
    falling back to the main landmark. Without either, blocks that are mostly links are dropped as navigation.
    Malformed markup is parsed on a best-effort basis.

    Null HTML is treated as empty. Duplicate pages count once in template detection, so they do not affect the result.
    A page has no template if it is the only one on its host, or if its URL is null or has no host. Every input row
    gets one output row.
    """
    limit_arrow_batch_size(pages.sparkSession)
    host = F.lower(F.regexp_extract(null_to_empty("url"), _HOST_PATTERN, 1))
    pages_with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        host.alias("host"),
        null_to_empty("html").alias("html"),
    )
    parsed_pages = materialize(
        pages_with_host.mapInArrow(_parse_pages, _PARSED_PAGE_SCHEMA).withColumn(
            "layout", F.xxhash64("host", "shape")
        )
    )
    slots = materialize(_assign_template_slots(parsed_pages))

    def is_content(block: Column) -> Column:
        return ~F.coalesce(
            F.array_contains(
                "template", _hash_slot_text(block["leaf"], block["text_hash"])
            ),
            F.lit(False),
        )

    templates = materialize_with_count(
        join_dimension(
            slots, _find_template_blocks(parsed_pages, slots), "host", "inner"
        ).drop("host")
    )
    pages_with_template = bloom_filter_join(
        parsed_pages.select("page_id", "url", "layout", "blocks"),
        templates,
        "layout",
        "left",
    )
    texts = pages_with_template.select(
        "page_id",
        "url",
        F.array_join(F.filter("blocks", is_content)["text"], " ").alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _parse_pages(batches: Batches) -> Batches:
    """Parse each page into its tree (``shape``), innermost ``landmark``, and the candidate content blocks within it."""

    @functools.lru_cache(maxsize=256)
    def get_tree_metadata(
        tree: dom.DomTree,
    ) -> tuple[str, dict[dom.Path, int], set[dom.Path]]:
        labels = dict(dom.iter_leaves(tree))
        nav_paths = {path for path, label in labels.items() if label == dom.LINKS}
        return (
            json.dumps(tree, separators=(",", ":")),
            {path: index for index, path in enumerate(labels)},
            nav_paths,
        )

    def parse_page(page_html: str) -> tuple[str, int, list[tuple[str, int, int]]]:
        tree, blocks = dom.parse_html(page_html)
        tree_json, leaf_indices, nav_paths = get_tree_metadata(tree)
        blocks = [block for block in blocks if not block.furniture]
        innermost_landmark = max(
            (block.landmark for block in blocks), default=dom.OUTSIDE
        )
        candidates = [
            (text, _hash_text(text), leaf_indices[path])
            for text, path, landmark, _ in blocks
            if landmark == innermost_landmark
            and (landmark != dom.OUTSIDE or path not in nav_paths)
        ]
        return tree_json, innermost_landmark, candidates

    for batch in split_batches(batches, "html"):
        trees, landmarks, blocks = zip(*map(parse_page, batch["html"].to_pylist()))
        parsed_columns = {
            "shape": trees,
            "landmark": pa.array(landmarks, pa.int32()),
            "blocks": pa.array(blocks, _BLOCKS_ARROW_TYPE),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("page_id", "url", "host")} | parsed_columns
        )


def _assign_template_slots(parsed_pages: DataFrame) -> DataFrame:
    """Map the leaves of each ``layout`` (a distinct tree on one ``host``) to ``slots`` in the host's wrapper."""

    def compute_slots(wrapper_json: str, tree_json: str) -> list[int]:
        tree = _to_dom_tree(json.loads(tree_json))
        alignment = dom.align_trees(_to_dom_tree(json.loads(wrapper_json)), tree)
        return [
            _hash_text(_slot_key(tree, path, alignment))
            for path, _ in dom.iter_leaves(tree)
        ]

    def align_layouts(batches: Batches) -> Batches:
        for batch in split_batches(batches, "shape"):
            slots = list(
                map(
                    compute_slots,
                    batch["wrapper"].to_pylist(),
                    batch["shape"].to_pylist(),
                )
            )
            yield batch.select(["host", "layout"]).append_column(
                "slots", pa.array(slots, pa.list_(pa.int64()))
            )

    layouts = parsed_pages.filter("host != ''").groupBy("host", "layout", "shape")
    layouts = materialize(
        layouts.agg(
            F.approx_count_distinct(F.xxhash64("blocks.text_hash"), 0.2).alias("pages")
        )
    )
    wrappers = layouts.groupBy("host").agg(
        F.max_by("shape", F.struct("pages", "layout")).alias("wrapper")
    )
    layouts_with_wrapper = join_dimension(
        layouts.drop("pages"), wrappers, "host", "inner"
    )
    return layouts_with_wrapper.mapInArrow(
        align_layouts, "host string, layout long, slots array<long>"
    )


def _slot_key(
    tree: dom.DomTree, path: dom.Path, alignment: dict[dom.Path, dom.Path]
) -> str:
    """Build a leaf's slot key from its nearest wrapper ancestor and label path, so unmatched nodes also get a slot."""
    ancestor_path, labels = (), []
    for depth, index in enumerate(path, start=1):
        tree = tree[1][index]
        labels.append(tree[0])
        ancestor_path = alignment.get(path[:depth], ancestor_path)
    return f"{ancestor_path} {'/'.join(labels)}"


def _to_dom_tree(nested: list) -> dom.DomTree:
    return nested[0], tuple(map(_to_dom_tree, nested[1]))


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _hash_slot_text(leaf: Column, text_hash: Column) -> Column:
    """Hash a block's text together with its slot, looked up by leaf index in ``slots``."""
    return F.xxhash64(F.get("slots", leaf), text_hash)


def _find_template_blocks(parsed_pages: DataFrame, slots: DataFrame) -> DataFrame:
    """Collect template blocks per ``host``. Each is on most pages, so there are under two average pages' worth."""
    nonempty_pages = parsed_pages.select(
        "layout", "landmark", "blocks.leaf", "blocks.text_hash"
    ).filter("size(leaf) > 0")
    slot_text_hashes = F.zip_with("leaf", "text_hash", _hash_slot_text).alias(
        "slot_text"
    )
    distinct_pages = (
        join_dimension(nonempty_pages, slots, "layout", "inner")
        .select("host", slot_text_hashes, "landmark")
        .distinct()
    )
    counts = distinct_pages.select(
        "host", "landmark", F.explode(F.array_distinct("slot_text")).alias("slot_text")
    )
    counts = counts.groupBy("host", "slot_text").agg(
        F.count("*").alias("pages"), F.max("landmark").alias("landmark")
    )
    counts = join_dimension(
        counts,
        distinct_pages.groupBy("host").agg(F.count("*").alias("all_pages")),
        "host",
        "inner",
    )

    def meets_threshold(min_pages: int, page_fraction: float) -> Column:
        return (F.col("pages") >= min_pages) & (
            F.col("pages") > page_fraction * F.col("all_pages")
        )

    is_template = F.when(
        F.col("landmark") == dom.IN_ARTICLE, meets_threshold(*_EVIDENCE_IN_ARTICLE)
    ).otherwise(meets_threshold(*_EVIDENCE))
    return (
        counts.filter(is_template)
        .groupBy("host")
        .agg(F.collect_list("slot_text").alias("template"))
    )
