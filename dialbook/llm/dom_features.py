"""Per-node DOM features for the main text extraction model."""

from __future__ import annotations

import re
from bisect import bisect
from itertools import accumulate

from dialbook.llm.dom import BOILERPLATE_WORDS, HEADING_TAGS, Node

# Multiplier applied to a node's prose weight for each ancestor marked as boilerplate.
_BOILERPLATE_DISCOUNT = 0.01
# Prior odds that each heading tag is the title, and lookahead limits for the prose after it.
_TITLE_ODDS = {"h1": 8, "h2": 0.25}
_LEAD_BLOCKS, _LEAD_CHARS = 4, 80
# Number of preceding prose characters that halves a heading's odds of being the title.
_TITLE_HALF_LIFE = 200
# Score multiplier for the element containing the lead (the first prose after the title).
_LEAD_BONUS = 8
_LABEL_CHARS = 120
_WORD = re.compile(r"\w+|©")

# Bin edges for the numeric features.
_LINK_EDGES = (0.05, 0.35, 0.7)
_LENGTH_EDGES = (20, 50, 120, 300)
_SHARE_EDGES = (0.02, 0.1, 0.3, 0.7)
_EARLIER_EDGES = (100, 250, 600)
_BLOCK_EDGES = (1, 2, 3, 6)


def node_features(nodes: list[Node]) -> list[tuple[str, ...]]:
    """Return a fixed-length tuple of markup, text and position feature names for each node."""
    page, features = _PageLayout(nodes), []
    scope_type = f"{nodes[page.scope].tag} {page.cues[page.scope]}"
    for index, node in enumerate(nodes):
        zone = page.zone(index)
        num_chars = page.chars[index]
        num_blocks = page.blocks[index]
        opening = page.openings[page.blocks_before[index]] if num_blocks else ""
        tag_type = "heading" if node.tag in HEADING_TAGS else node.tag
        link_density_bin = bisect(_LINK_EDGES, page.links[index] / (num_chars or 1))
        block_count_bin = bisect(_BLOCK_EDGES, num_blocks)
        features.append(
            (
                "bias",
                f"tags {nodes[max(node.parent, 0)].tag} {node.tag}",
                f"zone {zone}",
                f"zone {zone} {tag_type} {block_count_bin}",
                f"frame {scope_type} {zone}",
                f"cue {page.cues[index]}",
                f"cue {page.cues[index]} {zone}",
                f"opening {opening} {zone} {block_count_bin > 1}",
                f"links {link_density_bin} {tag_type}",
                f"links {link_density_bin} {zone}",
                f"length {bisect(_LENGTH_EDGES, num_chars / (num_blocks or 1))} {zone}",
                f"share {bisect(_SHARE_EDGES, num_chars / (page.chars[0] or 1))} {zone}",
                f"earlier {bisect(_EARLIER_EDGES, page.prose_before[index])} {zone} {block_count_bin > 1}",
                f"controls {page.controls[index] > 0} {zone}",
                f"only {num_blocks == page.blocks[node.parent]} {block_count_bin}",
            )
        )
    return features


class _PageLayout:
    """Subtree aggregates and three reference nodes used to classify each node's position.

    ``title`` is the most likely title block, ``core`` the element with the most prose of its own,
    and ``scope`` their enclosing article, falling back to their lowest common ancestor.
    """

    def __init__(self, nodes: list[Node]) -> None:
        self._nodes = nodes
        self._ends = _subtree_ends(nodes)
        self._texts = [index for index, node in enumerate(nodes) if node.text]
        self.blocks_before = [0, *accumulate(bool(node.text) for node in nodes)]
        self.blocks = self._totals([bool(node.text) for node in nodes])
        self.chars = self._totals([len(node.text) for node in nodes])
        self.links = self._totals([node.link_chars for node in nodes])
        self.controls = self._totals([node.controls for node in nodes])
        self.openings = [self._opening(index) for index in self._texts]

        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        h1_counts = self._totals([node.tag == "h1" for node in nodes])
        self.cues = [node.cue for node in nodes]
        for index, (cue, num_chars, h1_count) in enumerate(
            zip(self.cues, self.chars, h1_counts)
        ):
            if cue == "furniture" and num_chars >= self.chars[0] / (
                2 if h1_count else 1
            ):
                self.cues[index] = "wrapper"
        self._prose = _prose_weights(nodes, self.cues)
        self._in_masthead = _in_masthead(nodes, self.cues)
        self.prose_before = [0, *accumulate(self._prose)]
        self.title, lead_index = self._title_and_lead()
        self.core = self.scope = self._core(lead_index)
        while self.title and not self._holds(self.scope, self.title):
            self.scope = nodes[self.scope].parent
        ancestor = self.scope
        while ancestor and nodes[ancestor].tag != "article":
            ancestor = nodes[ancestor].parent
        self.scope = ancestor or self.scope

    def zone(self, index: int) -> str:
        if self._holds(index, self.core):
            return "around"
        if self._holds(index, self.title):
            return "title"
        if not self._holds(self.scope, index):
            return "before" if index < self.core else "after"
        if index < self.title:
            return "above"
        if self._holds(self.core, index):
            return "inside"
        return "between" if index < self.core else "below"

    def _holds(self, ancestor: int, descendant: int) -> bool:
        return ancestor <= descendant < self._ends[ancestor]

    def _totals(self, values: list[int]) -> list[int]:
        prefix_sums = [0, *accumulate(values)]
        return [
            prefix_sums[end] - start_sum
            for start_sum, end in zip(prefix_sums, self._ends)
        ]

    def _tag_of(self, block_index: int) -> str:
        return self._nodes[self._nodes[block_index].parent].tag

    def _is_link(self, block_index: int) -> bool:
        return 2 * self.links[block_index] > self.chars[block_index]

    def _opening(self, block_index: int) -> str:
        """Describe an element's first block by heading status or length, and boilerplate keywords."""
        text = self._nodes[block_index].text
        words = _WORD.findall(text[:_LABEL_CHARS].lower())
        block_type = (
            "heading"
            if self._tag_of(block_index) in HEADING_TAGS
            else bisect(_LENGTH_EDGES, len(text))
        )
        return f"{block_type} {BOILERPLATE_WORDS.isdisjoint(words)}"

    def _title_and_lead(self) -> tuple[int, int]:
        """Return the indices of the best-scoring heading and its lead block, or zeros if none."""
        best = (1.0, 0, 0)
        for position, block_index in enumerate(self._texts):
            odds = _TITLE_ODDS.get(self._tag_of(block_index), 0)
            odds *= 0.5 ** (self.prose_before[block_index] / _TITLE_HALF_LIFE)
            if self._in_masthead[block_index] or self._is_link(block_index):
                odds *= _BOILERPLATE_DISCOUNT
            for lead_index in (
                self._texts[position + 1 : position + 1 + _LEAD_BLOCKS] if odds else ()
            ):
                if self._tag_of(lead_index) in _TITLE_ODDS:
                    break
                if (score := odds * min(self._prose[lead_index], _LEAD_CHARS)) > best[
                    0
                ]:
                    best = (score, block_index, lead_index)
                odds /= 10 if self._is_link(lead_index) else 2
        return best[1:]

    def _core(self, lead_index: int) -> int:
        """Return the index of the container with the highest prose score.

        A block's container is its nearest ancestor with multiple blocks or an ``article`` cue.
        """
        containers, scores = [0], [0.0] * len(self._nodes)
        for node, weight in zip(self._nodes[1:], self._prose[1:]):
            is_container = (
                self.blocks[node.parent] > 1
                or self._nodes[node.parent].cue == "article"
            )
            containers.append(node.parent if is_container else containers[node.parent])
            scores[containers[-1]] += weight
        scores[containers[lead_index]] *= _LEAD_BONUS if lead_index else 1
        return max(range(len(scores)), key=scores.__getitem__)


def _subtree_ends(nodes: list[Node]) -> list[int]:
    """Return each subtree's exclusive end index: node ``n``'s subtree is ``nodes[n:ends[n]]``."""
    ends = list(range(1, len(nodes) + 1))
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index].parent
        ends[parent] = max(ends[parent], ends[index])
    return ends


def _in_masthead(nodes: list[Node], cues: list[str]) -> list[bool]:
    """Return whether each node is inside boilerplate that is not itself part of an article."""
    inherited_cues = [""]
    for node, cue in zip(nodes[1:], cues[1:]):
        parent_cue = inherited_cues[node.parent]
        inherited_cues.append(
            parent_cue if parent_cue == "article" else cue or parent_cue
        )
    return [cue == "furniture" for cue in inherited_cues]


def _prose_weights(nodes: list[Node], cues: list[str]) -> list[float]:
    """Return each node's own non-link minus link character count, discounted inside boilerplate."""
    discounts = [1.0]
    for node, cue in zip(nodes[1:], cues[1:]):
        discounts.append(
            discounts[node.parent]
            * (_BOILERPLATE_DISCOUNT if cue == "furniture" else 1)
        )
    net_chars = (max(len(node.text) - 2 * node.link_chars, 0) for node in nodes)
    return [chars * discount for chars, discount in zip(net_chars, discounts)]
