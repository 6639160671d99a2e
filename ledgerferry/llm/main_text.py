"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Python is only used to split a page into blocks. The rules are Spark expressions over the page's
array of blocks, so there is no shuffle and both passes run in linear time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    expr,
    flatten,
    lower,
    size,
    split,
    transform,
    when,
    zip_with,
)

from ledgerferry.llm.batches import text_udf, sanitize_text
from ledgerferry.llm.html_blocks import (
    ARTICLE,
    BLOCKS_SCHEMA,
    SURROUNDINGS,
    split_blocks,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be but by for from had has have he in is it not of on or she that the
    they this to was we were which will with you
    auch auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne pas pour que qui se sur un une
    al como con del el las lo los no para por su una y
""".split()

# The first three labels are final after the first pass; the second pass resolves the other two.
CONTENT = "content"
BOILERPLATE = "boiler"
LINKS = "links"
LIKELY = "likely"
UNCLEAR = "unclear"


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification rules. Lengths are in characters, densities between 0 and 1."""

    short_length: int = 70
    long_length: int = 150
    min_stop_word_density: float = 0.12
    max_link_density: float = 0.5
    stop_words: Sequence[str] = tuple(STOP_WORDS)

    def label(self, block: Column) -> Column:
        length = F.length(block["text"])
        words = split(lower(block["text"]), " ")
        n_stop_words = size(F.filter(words, lambda word: word.isin(*self.stop_words)))
        is_mostly_links = block["link_density"] > self.max_link_density
        has_enough_plain_text = (
            length * (1 - block["link_density"]) >= self.short_length
        )
        is_in_article = block["zone"] == ARTICLE
        return (
            when(block["zone"] == SURROUNDINGS, BOILERPLATE)
            .when((block["tag"] == "h1") & (is_in_article | ~is_mostly_links), CONTENT)
            .when(is_mostly_links & ~(is_in_article & has_enough_plain_text), LINKS)
            .when(length < self.short_length, UNCLEAR)
            .when(n_stop_words < self.min_stop_word_density * size(words), UNCLEAR)
            .when(length < self.long_length, LIKELY)
            .otherwise(CONTENT)
        )


def extract_main_text(pages: DataFrame, rules: BlockRules | None = None) -> DataFrame:
    """Replace the `html` column with `text`: the page's content blocks, joined by single spaces.

    Character references are decoded and whitespace is collapsed. Other columns pass through, but
    an existing `text` column is overwritten. Null or empty HTML and pages without content yield
    an empty string. Pages are parsed in full regardless of length or nesting depth, and malformed
    markup is parsed on a best-effort basis. Duplicate rows produce identical output, and empty
    input returns an empty DataFrame.
    """
    rules = rules or BlockRules()

    def split_pages(html_batch: pa.Array) -> list[list[tuple]]:
        return [split_blocks(html) for html in html_batch.to_pylist()]

    def label_block(block: Column, index: Column) -> Column:
        return block.withField("label", rules.label(block)).withField(
            "place", index + 1
        )

    # Pad both ends with a boilerplate sentinel so every block has two resolved neighbours.
    sentinel = expr(f"array(struct('', '', 0.0, '{SURROUNDINGS}', -1))").cast(
        BLOCKS_SCHEMA
    )
    blocks = concat(
        sentinel, text_udf(split_pages, BLOCKS_SCHEMA)(sanitize_text("html")), sentinel
    )
    content_blocks = _evaluate_once(
        transform(blocks, label_block), _select_content_blocks
    )
    return pages.withColumn("text", array_join(content_blocks["text"], " ")).drop(
        "html"
    )


def _select_content_blocks(blocks: Column) -> Column:
    """Run the second pass, filtering each resolved block with the unresolved ones after it."""

    def filter_segment(before: Column, after: Column) -> Column:
        segment = F.slice(blocks, before["place"], after["place"] - before["place"])
        return F.filter(segment, lambda block: _is_content(block, before, after))

    def filter_all_segments(resolved: Column) -> Column:
        n_pairs = size(resolved) - 1
        return zip_with(
            F.slice(resolved, 1, n_pairs), F.slice(resolved, 2, n_pairs), filter_segment
        )

    resolved = F.filter(
        blocks, lambda block: block["label"].isin(CONTENT, BOILERPLATE, LINKS)
    )
    return flatten(_evaluate_once(resolved, filter_all_segments))


def _is_content(block: Column, before: Column, after: Column) -> Column:
    """Return whether a block is content, given its nearest resolved neighbours.

    An unresolved block is content if both neighbours are. If only one is, the block must share
    its container or be a likely paragraph. Inside a marked-up article, every neighbour except
    links counts as content, and a heading immediately followed by links is dropped with them.
    """

    def is_related_content(neighbour: Column) -> Column:
        is_paragraph = (block["label"] == LIKELY) & (block["tag"] == "p")
        is_sibling = block["container"] == neighbour["container"]
        return (neighbour["label"] == CONTENT) & (is_paragraph | is_sibling)

    def is_link_list(neighbour: Column) -> Column:
        return (neighbour["label"] == LINKS) & (neighbour["zone"] == ARTICLE)

    is_heading = block["tag"].rlike("^h[2-6]$") & (after["place"] == block["place"] + 1)
    is_caption = (
        (block["label"] == UNCLEAR) & (block["tag"] != "p") & is_link_list(before)
    )
    is_between_content = (before["label"] == CONTENT) & (after["label"] == CONTENT)
    return (
        when(block["place"] == before["place"], block["label"] == CONTENT)
        .when(
            block["zone"] == ARTICLE, ~(is_link_list(after) & (is_heading | is_caption))
        )
        .otherwise(
            is_between_content | is_related_content(before) | is_related_content(after)
        )
    )


def _evaluate_once(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often a lambda references it."""
    return transform(array(value), func)[0]
