"""Extract page features for a site style tree, and use the tree to remove boilerplate.

Entropy cannot distinguish reader comments or rotating adverts from an article, and gives no signal
for a single-page site. Markup therefore provides the prior: a small page count is weak evidence, an
``article`` gets more weight, and an element marked as boilerplate is removed unless it contains
the page's important text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from tidecast.llm.dom import (
    LAYOUT_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    Page,
    BoilerplateLevel,
    stable_hash,
)

PAGES, STYLE, CONTENT = range(3)

_ATTENUATION = 0.9
# Pseudo-counts, in pages, for the prior that a node is content, outside and inside an article.
_PRIOR_PAGES, _PRIOR_PAGES_IN_ARTICLE = 0.5, 5.0
_ARTICLE_WEIGHT = 2
_MAX_SHORT_BLOCK_WORDS = 12
# A story is a branch with a headline and several times the headline's word count. It needs a
# smaller share of its parent's words to be selected as the main branch.
_STORY_IN_HEADLINES = 4
_SHARE_OF_STORY = 0.2
_SHARE_OF_MAIN_BRANCH = 0.5
_DIGITS = re.compile(r"\d+")


class TreeNode(NamedTuple):
    """Site-wide statistics for one node; ``n_words`` is the mean word count of its direct text."""

    n_pages: float = 1
    n_styles: float = 0
    n_words: float = 0
    presentation: float = 1
    content: float = 1


SiteTree = Mapping[int, TreeNode]


def extract_page_features(page: Page) -> tuple[int, Counter[tuple[int, int, int, int]]]:
    """Return a page's content hash, which ignores boilerplate, and its feature counts.

    A feature is a (path, kind, hash, word count) tuple. A short block yields one feature per word;
    a long block yields one feature weighted by its word count. Individual numbers recur by chance,
    so numeric blocks match only if all the numeric blocks in their passage do.
    """
    blocks = _remove_boilerplate(page, defaultdict(lambda: 1.0), 0)
    features = Counter()
    for path in get_node_paths(page):
        features[path, PAGES, 0, 0] = 1
    for element in {element.path: element for element in page.elements}.values():
        features[element.path, STYLE, stable_hash(element.style), 0] = 1
    numeric_blocks = []
    for block in page.blocks:
        path = block.element.path
        if _is_long(block):
            features[path, CONTENT, stable_hash(block.text), block.n_words] += 1
        elif _is_mostly_numeric(block):
            numeric_blocks.append(block)
        else:
            features.update(
                (path, CONTENT, stable_hash(w), 1)
                for w in _normalize_block_text(block).lower().split()
            )
    for block, passage in zip(numeric_blocks, _hash_passages(numeric_blocks)):
        features[
            block.element.path, CONTENT, stable_hash(block.text, passage), block.n_words
        ] += 1
    return (
        stable_hash(
            "\n".join(map(_normalize_block_text, blocks)), page.elements[0].path
        ),
        features,
    )


def get_node_paths(page: Page) -> set[int]:
    """Return a page's element paths and passage hashes, both of which identify tree nodes."""
    return {element.path for element in page.elements}.union(
        _hash_passages(page.blocks)
    )


def composite_importance(page: Page, site: SiteTree) -> dict[Element, float]:
    """Combine each node's presentation and content scores. Direct text counts as an extra child."""
    importance = {}
    for element in reversed(page.elements):
        node = site.get(element.path)
        child_scores = {child.path: importance[child] for child in element.children}
        if node and node.n_words:
            child_scores[element.path] = node.content
        mean_score = sum(child_scores.values()) / max(len(child_scores), 1)
        weight = _ATTENUATION**node.n_styles if node and element.children else 1.0
        importance[element] = (
            weight * mean_score + (1 - weight) * node.presentation if node else 1
        )
    return importance


def main_text(page: Page, site: SiteTree, threshold: float) -> str:
    """Map a page onto its site tree, prune noisy branches and return the main branch's text."""
    scores = {}
    for element, importance in composite_importance(page, site).items():
        n_others = site.get(element.path, TreeNode()).n_pages - 1
        prior = _PRIOR_PAGES_IN_ARTICLE if element.article else _PRIOR_PAGES
        child_scores = (
            scores[child] for child in element.children if not child.suspicion
        )
        scores[element] = max(
            [(importance * n_others + prior) / (n_others + prior), *child_scores]
        )

    passage_by_element = {
        block.element: passage
        for block, passage in zip(page.blocks, _hash_passages(page.blocks))
    }
    blocks, sections, content_passages = (
        _remove_boilerplate(page, scores, threshold),
        defaultdict(list),
        set(),
    )
    for block in blocks:
        sections[block.element.article].append(
            (block, passage_by_element[block.element])
        )
    for section in sections.values():
        content_passages |= _find_non_template_passages(
            section, scores, site, threshold
        )
    blocks = [
        block
        for block in blocks
        if passage_by_element[block.element] in content_passages
    ]
    return "\n".join(block.text for block in _select_main_branch(page, blocks, site))


def _is_long(block: Block) -> bool:
    return block.n_words > _MAX_SHORT_BLOCK_WORDS


def _is_headline(block: Block) -> bool:
    return block.element.tag == "h1"


def _is_mostly_numeric(block: Block) -> bool:
    """Check whether a short block is mostly numbers; half is enough in a table or list ("3 kg")."""
    if _is_long(block) or not _DIGITS.search(block.text):
        return False
    n_numbers = sum(1 for word in block.text.split() if _DIGITS.search(word))
    return 2 * n_numbers + bool(block.element.listing) > block.n_words


def _is_link_list(block: Block) -> bool:
    is_prose = block.element.article or block.element.tag in PROSE_TAGS
    return not is_prose and 2 * block.n_linked > len(block.text)


def _normalize_block_text(block: Block) -> str:
    """Normalize digits in short non-article phrases so that template counters and dates match."""
    is_phrase = not (
        block.element.article or _is_long(block) or _is_mostly_numeric(block)
    )
    return _DIGITS.sub("0", block.text) if is_phrase else block.text


def _hash_passages(blocks: list[Block]) -> list[int]:
    """Hash each block's passage: its enclosing table or list, or else all text at its node."""
    paths = [block.element.listing or block.element.path for block in blocks]
    texts = defaultdict(list)
    for path, block in zip(paths, blocks):
        texts[path].append(_normalize_block_text(block))
    hashes = {
        path: stable_hash("\n".join(["", *parts]), path)
        for path, parts in texts.items()
    }
    return [hashes[path] for path in paths]


def _remove_boilerplate(
    page: Page, scores: Mapping[Element, float], threshold: float
) -> list[Block]:
    """Drop link lists, declared boilerplate, and hinted boilerplate with no important prose."""
    blocks = [block for block in page.blocks if not _is_link_list(block)]
    min_score = threshold * max((scores[block.element] for block in blocks), default=0)
    content_elements = {
        block.element
        for block in blocks
        if (_is_long(block) or block.element.tag in PROSE_TAGS)
        and scores[block.element] >= min_score
    }
    for element in reversed(page.elements):
        if (
            element in content_elements
            and element.suspicion < BoilerplateLevel.DECLARED
        ):
            content_elements.add(element.parent)
    wrappers = _find_content_wrappers(page, blocks, scores)
    boilerplate = set()
    for element in page.elements:
        max_level = (
            BoilerplateLevel.HINTED
            if element in content_elements
            else BoilerplateLevel.NONE
        )
        is_rejected = element.suspicion > max_level and element not in wrappers
        if is_rejected or element.parent in boilerplate:
            boilerplate.add(element)
    return [block for block in blocks if block.element not in boilerplate]


def _find_content_wrappers(
    page: Page, blocks: list[Block], scores: Mapping[Element, float]
) -> set[Element]:
    """Find declared boilerplate that wraps a story outweighing all text not declared as such."""
    regions = {None: None}
    weights = Counter({None: 0})
    headline_weights = Counter()
    candidates = set()
    for element in page.elements:
        parent_region = regions[element.parent]
        is_visible = (
            not parent_region or parent_region.suspicion < BoilerplateLevel.HIDDEN
        )
        regions[element] = (
            element
            if is_visible and element.suspicion >= BoilerplateLevel.DECLARED
            else parent_region
        )
        if element.tag == "main" or (element.tag == "h1" and element.article):
            candidates.add(regions[element])
    for block in blocks:
        region = regions[block.element]
        weight = block.n_words * scores[block.element]
        weights[region] += weight
        headline_weights[region] += weight * _is_headline(block)
        if region and region.tag == "form" and _is_long(block):
            candidates.add(region)
    candidates.update(
        r for r in weights if 0 < _STORY_IN_HEADLINES * headline_weights[r] < weights[r]
    )
    visible_regions = (
        r
        for r in weights
        if not r or (r in candidates and r.suspicion < BoilerplateLevel.HIDDEN)
    )
    return set(_iter_self_and_ancestors(max(visible_regions, key=weights.__getitem__)))


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_non_template_passages(
    section: list[tuple[Block, int]],
    scores: Mapping[Element, float],
    site: SiteTree,
    threshold: float,
) -> set[int]:
    """Return the non-template passages of an article, or of a page's text outside articles.

    Template text scores far below the section's top score and is repeated on other pages. Outside
    articles, short phrases can count as template without being repeated verbatim.
    """
    min_score = threshold * max(scores[block.element] for block, _ in section)
    word_counts, content_passages = Counter(), set()
    for block, passage in section:
        word_counts[passage] += block.n_words
        is_unique = passage not in site and (block.element.article or _is_long(block))
        is_protected = block.element.article and (
            _is_headline(block) or _is_mostly_numeric(block)
        )
        if is_unique or is_protected or scores[block.element] >= min_score:
            content_passages.add(passage)

    body = [
        block
        for block, passage in section
        if passage in content_passages and not _is_headline(block)
    ]
    has_body = (
        any(map(_is_long, body))
        or 2 * sum(b.n_words for b in body) > word_counts.total()
    )
    [(longest_passage, _)] = word_counts.most_common(1)
    if longest_passage not in content_passages and not has_body:
        # Pages that differ only in a headline or date line share the same body. Treat a passage
        # as template only if it appears on more pages than that body.
        n_pages = {
            passage: site.get(passage, TreeNode()).n_pages for passage in word_counts
        }
        content_passages.update(
            passage
            for passage in word_counts
            if n_pages[passage] <= n_pages[longest_passage]
        )
    return content_passages


def _select_main_branch(page: Page, blocks: list[Block], site: SiteTree) -> list[Block]:
    """Descend while one container has most of the words, then drop its secondary articles.

    Word counts are site-wide averages, so one long comment does not outweigh an article.
    """
    blocks_per_path = Counter(block.element.path for block in blocks)
    weights = Counter()
    with_headline = {block.element for block in blocks if _is_headline(block)}
    for block in blocks:
        node, element = site.get(block.element.path), block.element
        n_words = (
            node.n_words / blocks_per_path[element.path] if node else block.n_words
        )
        weights[element] += n_words * (_ARTICLE_WEIGHT if element.article else 1)
    prose_parents = {
        block.element.parent for block in blocks if block.element.tag in PROSE_TAGS
    }
    with_content_tag = {
        element for element in page.elements if element.tag in ("article", "main")
    }
    min_story_weight = _STORY_IN_HEADLINES * max(
        map(weights.__getitem__, with_headline), default=0
    )
    for element in reversed(page.elements[1:]):
        weights[element.parent] += weights[element]
        for element_set in (with_headline, with_content_tag):
            if element in element_set:
                element_set.add(element.parent)

    root = page.elements[0]
    while True:
        layout_tags = () if root in prose_parents or root.article else LAYOUT_TAGS
        containers = [
            child
            for child in root.children
            if child in with_content_tag or child.tag in layout_tags
        ]
        stories = [
            child
            for child in containers
            if child in with_headline and weights[child] > min_story_weight
        ]
        main = max(stories or containers, key=weights.__getitem__, default=None)
        loses_headline = root in with_headline and main not in with_headline
        min_share = _SHARE_OF_STORY if stories else _SHARE_OF_MAIN_BRANCH
        if main is None or loses_headline or weights[main] <= min_share * weights[root]:
            break
        root = main

    subtree = {root}
    subtree.update(element for element in page.elements if element.parent in subtree)
    blocks = [block for block in blocks if block.element in subtree]
    root_blocks = [block for block in blocks if block.element.article is root.article]
    if any(
        not _is_headline(block) and (root.article or _is_long(block))
        for block in root_blocks
    ):
        return root_blocks
    articles = (
        b.element.article for b in blocks if b.element.article is not root.article
    )
    main_article = max(
        articles,
        key=lambda article: (article in with_headline, weights[article]),
        default=None,
    )
    return [
        block
        for block in blocks
        if block.element.article in (root.article, main_article)
    ]
