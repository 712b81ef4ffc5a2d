"""Main text extraction from HTML by two-pass boilerplate removal (based on Pomikálek, 2011).

The first pass classifies each block independently by its length, link density, stop-word density
and markup zone. The second pass resolves ambiguous blocks using the labels of their nearest
unambiguous neighbours.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickloom.llm.html_blocks import HEADINGS, ROOT_CONTAINER, Block, Zone, split_blocks
from tickloom.llm.words import sanitize_text

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he in is it not of on or she that the they"
    " this to was we were which with you"
    " als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu"
    " au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une"
    " al como con del el las lo los más no para por se su una y".split()
)
# Headings that start a user comment section, in the same languages.
COMMENTS_HEADING = re.compile(
    r"(\d+ )?(reader |user )?(comments?|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|\d+ (reply|replies|responses?)|(add|leave|post) a (comment|reply)",
    re.IGNORECASE,
)


class Label(Enum):
    """First-pass classification of a block. `NEAR_GOOD` and `SHORT` are ambiguous."""

    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


# Container ID and label of an unambiguous block. The ID is None at a content boundary.
Neighbour = tuple[int | None, Label]


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters, and densities are fractions.

    Blocks marked up as main content may have a higher link density and are not rejected for low
    stop-word density alone, since tables, code and unlisted languages have no stop words.
    """

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.3
    max_article_link_density: float = 0.6
    min_article_share: float = 0.75

    def is_furniture(self, block: Block) -> bool:
        """Return whether zone, link density or a copyright sign marks the block as boilerplate."""
        if block.zone >= Zone.MAIN:
            return block.link_density > self.max_article_link_density
        is_link_heavy = block.link_density > self.max_link_density
        return block.zone == Zone.BOILERPLATE or is_link_heavy or "©" in block.text

    def classify(self, block: Block) -> Label:
        """Classify a block independently of its neighbours."""
        in_main = block.zone >= Zone.MAIN
        if self.is_furniture(block):
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = block.text.lower().split()
        density = sum(word.strip(".,;:!?") in self.stop_words for word in words) / len(
            words
        )
        if density >= self.high_stop_density and (
            in_main or len(block.text) >= self.long_length
        ):
            return Label.GOOD
        return (
            Label.NEAR_GOOD
            if in_main or density >= self.low_stop_density
            else Label.BAD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace `html` with `text`, the page's content blocks in order, separated by blank lines.

    Rows are processed independently, with no limit on page length. Null, empty or boilerplate-only
    pages produce an empty string. Malformed HTML is parsed on a best-effort basis. An existing
    `text` column is overwritten, and all other columns pass through.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py(), rules) for page in html_batch], pa.string()
        )

    return pages.withColumn("text", extract(sanitize_text("html"))).drop("html")


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks = _regroup_paragraphs(
        _truncate_at_comments(split_blocks(html), rules), rules
    )
    labelled = [
        (block, rules.classify(block))
        for block in _infer_article_container(blocks, rules)
    ]
    best_zone = max(
        (block.zone for block, label in labelled if label != Label.BAD),
        default=Zone.UNMARKED,
    )
    if best_zone == Zone.UNMARKED:
        boundary_label = Label.BAD
    else:
        # Treat the article boundaries as GOOD neighbours, and drop embedded blocks of other zones.
        labelled, boundary_label = [
            pair for pair in labelled if _is_in_content_zone(pair[0], best_zone)
        ], Label.GOOD
    if boundary_label == Label.BAD and all(
        label != Label.GOOD for _, label in labelled
    ):
        labelled = [
            (block, Label.GOOD if label == Label.NEAR_GOOD else label)
            for block, label in labelled
        ]

    before = _find_preceding_labels(labelled, boundary_label)
    after = _find_preceding_labels(labelled[::-1], boundary_label)[::-1]
    with_context = zip(labelled, before, after)
    return "\n\n".join(
        pair[0].text
        for pair, *neighbours in with_context
        if _should_keep_block(*pair, *neighbours)
    )


def _truncate_at_comments(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """End the page at a heading that opens the readers' comments.

    It must come after the title and some prose, and no further section of its rank may follow it.
    """
    cutoffs, later_sections = [], set()
    for i, block in reversed([*enumerate(blocks)]):
        if block.tag not in HEADINGS or block.zone == Zone.BOILERPLATE:
            continue
        if block.tag == "h1":
            break
        if not COMMENTS_HEADING.fullmatch(block.text):
            later_sections.add((block.container, block.tag))
        elif (block.container, block.tag) not in later_sections:
            cutoffs.append(i)
    if not cutoffs:
        return blocks
    best_zone = max(block.zone for block in blocks)
    body_labels = (Label.GOOD, Label.NEAR_GOOD)
    body_indices = (
        i
        for i, b in enumerate(blocks)
        if b.zone == best_zone and rules.classify(b) in body_labels
    )
    body_start = next(body_indices, 0)
    return blocks[
        : min((cutoff for cutoff in cutoffs if cutoff > body_start), default=None)
    ]


def _regroup_paragraphs(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Reassign single-block `div`s that act as paragraphs to their parent container.

    Their combined text must be longer than the parent's other text. A container that starts or
    ends with boilerplate is treated as page layout, so its children are not merged.
    """
    block_counts = Counter(block.container for block in blocks)
    singleton_mask = [
        block.tag == "div" and block_counts[block.container] == 1 for block in blocks
    ]
    length_diff, first, last = Counter(), {}, {}
    for block, is_singleton in zip(blocks, singleton_mask):
        if is_singleton:
            length_diff[block.outer] += len(block.text) * (
                not rules.is_furniture(block)
            )
        elif block.tag not in HEADINGS:
            length_diff[block.container] -= len(block.text)
        for container in (block.container, block.outer):
            first.setdefault(container, block)
            last[container] = block
    targets = {
        container
        for container in (+length_diff).keys() - {ROOT_CONTAINER}
        if not (
            rules.is_furniture(first[container]) or rules.is_furniture(last[container])
        )
    }
    return [
        (
            replace(block, container=block.outer)
            if is_singleton and block.outer in targets
            else block
        )
        for block, is_singleton in zip(blocks, singleton_mask)
    ]


def _infer_article_container(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Mark the container with the most text as the article if the markup does not identify one.

    The container must include or directly follow the title, or hold most of the page's text.
    """
    lengths = Counter()
    for block in blocks:
        if block.zone >= Zone.UNMARKED and block.link_density <= rules.max_link_density:
            if block.zone == Zone.ARTICLE:
                return blocks
            lengths[block.container] += len(block.text) * (block.tag not in HEADINGS)
    largest = max(+lengths, key=lengths.get, default=ROOT_CONTAINER)
    if largest == ROOT_CONTAINER:
        return blocks

    indices = [i for i, block in enumerate(blocks) if block.container == largest]
    titles = [i for i in (max(indices[0] - 1, 0), *indices) if blocks[i].tag == "h1"]
    if not titles and lengths[largest] < rules.min_article_share * lengths.total():
        return blocks
    nested = (
        i
        for i in range(indices[0], indices[-1])
        if rules.classify(blocks[i]) == Label.GOOD
    )
    article_indices = {*indices, *titles, *nested}
    return [
        replace(b, zone=Zone.ARTICLE) if i in article_indices else b
        for i, b in enumerate(blocks)
    ]


def _is_in_content_zone(block: Block, best_zone: Zone) -> bool:
    return block.zone == best_zone or (block.tag == "h1" and block.zone == Zone.MAIN)


def _find_preceding_labels(
    labelled: Iterable[tuple[Block, Label]], boundary_label: Label
) -> list[Neighbour]:
    """Return the container and label of the nearest unambiguous block before each block."""
    nearest = [(None, boundary_label)]
    for block, label in labelled:
        is_unambiguous = label in (Label.GOOD, Label.BAD)
        nearest.append((block.container, label) if is_unambiguous else nearest[-1])
    return nearest[:-1]


def _should_keep_block(
    block: Block, label: Label, before: Neighbour, after: Neighbour
) -> bool:
    """Neighbours that agree decide. Else a heading follows what it heads, a line its container."""
    if label in (Label.GOOD, Label.BAD):
        return label == Label.GOOD
    if before[1] == after[1] or (block.tag in HEADINGS and block.tag != "h1"):
        return after[1] == Label.GOOD
    good_container = (before if before[1] == Label.GOOD else after)[0]
    is_title = block.tag == "h1" and after[1] == Label.GOOD
    return (
        is_title
        or label == Label.NEAR_GOOD
        or good_container in (None, block.container)
    )
