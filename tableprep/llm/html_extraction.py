"""Main-text extraction using tag-path ratios.

An article's paragraphs share a path from the page root, and that path has a lot of text and
punctuation per containing element. Menus have little, and reader comments spread theirs over many
containers (Wu, Li, Hu and Wu, "Web news extraction via path ratios", 2013). The algorithm is:

1. Sum text length and punctuation per root-to-leaf path and divide by its number of containers.
2. Smooth the ratios over nearby paths, so that headings, lists and short lines are kept along with
   the surrounding paragraphs.
3. Fuse the ratios into one score that also accounts for markup weights and link density.
4. Use the best path to locate the main content container. All paths inside it inherit its ratios.
5. Classify paths as content if they reach a given fraction of the best score.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import partial
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.frames import apply_text_udf
from tableprep.llm.html_blocks import HEADINGS, TEXT_ELEMENTS, Block, Element, parse
from tableprep.llm.html_evidence import compute_markup_weights

_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?。，、；：！？،؛؟।]")
_WORD_PATTERN = re.compile(r"[a-z]+")

_NEIGHBOUR_WEIGHT = 0.2
_NEIGHBOUR_WEIGHT_IN_ARTICLE = 0.35
_TITLE_BONUS = 2.0
_DECAY_PER_STEP = 0.5
_MAX_LINK_DENSITY = 0.6
# Link-heavy paths are treated as citations inside the main content and as menus elsewhere.
_SOURCES_WEIGHT, _MENU_WEIGHT = 0.5, 1e-6
# Even a single character scores above this unless it is penalized.
_MIN_SCORE = 0.01


@dataclass(eq=False, slots=True)
class _Path:
    """A tag path, shared by all elements reached by the same steps from the root."""

    parent: "_Path | None"
    tag: str
    # The product of the markup weights along the path.
    weight: float = 1.0
    # The path of the nearest article or main element.
    article: "_Path | None" = None
    # The path of the nearest layout element. Paths that share a frame are at distance zero.
    frame: "_Path" = None
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    holders: set[Element] = field(default_factory=set)


def extract_main_text(
    pages: DataFrame, html: str = "html", output: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add the :func:`main_text` of each full page, and its length in code points as ``n_chars``.

    Pages that are null or have no content produce an empty string. No shuffle is required.
    """
    text = apply_text_udf(partial(main_text, threshold=threshold), html, "string")
    extracted_df = pages.withColumn(output, text)
    return extracted_df.withColumn(
        "n_chars", F.length(extracted_df[output]).cast("bigint")
    )


def main_text(html: str, threshold: float = 0.3) -> str:
    """Return the text of the blocks on content paths, in document order, separated by blank lines."""
    elements, blocks = parse(html)
    path_by_element = _aggregate_by_path(elements, blocks)
    scores = _score_paths(list(dict.fromkeys(path_by_element.values())))
    cutoff = max(threshold * max(scores.values(), default=0), _MIN_SCORE)
    content_paths = {path for path, score in scores.items() if score >= cutoff}
    return "\n\n".join(
        block.text
        for block in blocks
        if path_by_element[block.element] in content_paths
    )


def _aggregate_by_path(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _Path]:
    """Map each element to its tag path and aggregate text block statistics per path."""
    root = _Path(None, "body")
    root.frame = root
    path_by_element = {elements[0]: root}
    container_by_element = {elements[0]: elements[0]}
    paths = {}
    weights = compute_markup_weights(elements, blocks)
    # Table cells that contain block elements are layout; other cells are data within the text.
    layout_cells = {
        element.parent for element in elements[1:] if element.parent.tag == "td"
    }
    for element in elements[1:]:
        tag = element.tag
        parent = path_by_element[element.parent]
        is_text = tag in TEXT_ELEMENTS or (
            tag == "section" and parent.article is not None
        )
        is_text = is_text and element not in layout_cells
        path_key = (
            parent,
            tag,
            is_text,
            "" if is_text else _name(element),
            weights[element],
        )
        if path_key not in paths:
            path = paths[path_key] = _Path(
                parent, tag, parent.weight * weights[element]
            )
            path.article = path if weights[element] > 1 else parent.article
            path.frame = parent.frame if is_text else path
        path_by_element[element] = paths[path_key]
        container_by_element[element] = (
            container_by_element[element.parent] if is_text else element
        )
    for block in blocks:
        path = path_by_element[block.element]
        path.chars += len(block.text)
        path.link_chars += block.link_chars
        path.punctuation += len(_PUNCTUATION_PATTERN.findall(block.text))
        path.holders.add(container_by_element[block.element])
    return path_by_element


def _score_paths(paths: list[_Path]) -> dict[_Path, float]:
    """Return the fused score of each path that has text. ``paths`` lists parents before children."""
    candidates = [path for path in paths if path.chars]
    if not candidates:
        return {}
    frames = [path for path in paths if path.frame is path]
    ratios = _fuse_ratios(candidates, frames)

    def compute_weight(path: _Path, link_weight: float) -> float:
        is_link_heavy = (
            path.link_chars > _MAX_LINK_DENSITY * path.chars
            and path.tag not in HEADINGS
        )
        return path.weight * (link_weight if is_link_heavy else 1)

    best = max(
        candidates,
        key=lambda path: ratios[path.frame] * compute_weight(path, _MENU_WEIGHT),
    )
    container = best.article or best.frame
    distances = _compute_tree_distances(best.frame, frames)
    # Exclude the body: it contains every path, so being inside it is not a content signal.
    contained_paths = {container} - {paths[0]}
    for path in paths:
        if path.parent in contained_paths:
            contained_paths.add(path)

    def score(path: _Path) -> float:
        if path in contained_paths:
            is_citation = path.article is not None or path.frame is container
            link_weight = _SOURCES_WEIGHT if is_citation else _MENU_WEIGHT
            return ratios[best.frame] * min(
                compute_weight(path, link_weight), best.weight
            )
        is_near = distances[path.frame] <= 3 and bool(path.article) == bool(
            best.article
        )
        if path.tag == "h1" and is_near:
            return ratios[best.frame] * best.weight * min(path.weight, 1)
        decay = _DECAY_PER_STEP ** max(distances[path.frame] - 1, 0)
        return ratios[path.frame] * decay * compute_weight(path, _MENU_WEIGHT)

    has_content = ratios[best.frame] * compute_weight(best, _MENU_WEIGHT) >= _MIN_SCORE
    return {path: score(path) for path in candidates} if has_content else {}


def _fuse_ratios(candidates: list[_Path], frames: list[_Path]) -> dict[_Path, float]:
    """Return the geometric mean of the smoothed text and punctuation ratios for each frame."""
    text, punctuation = Counter(), Counter()
    for path in candidates:
        scale = _compute_smoothing_weight(path, path.frame) / len(path.holders)
        text[path.frame] += scale * max(path.chars - path.link_chars, 1)
        punctuation[path.frame] += scale * path.punctuation
    text, punctuation = _smooth_ratios(text, frames), _smooth_ratios(
        punctuation, frames
    )
    title_frames = {path.frame for path in candidates if path.tag == "h1"}

    def compute_fused_ratio(frame: _Path) -> float:
        near_title = frame in title_frames or (
            frame.parent is not None and frame.parent.frame in title_frames
        )
        # Add a small fraction of the text ratio so articles without punctuation don't score zero.
        ratio = sqrt(text[frame] * (punctuation[frame] + text[frame] / 200))
        return ratio * _TITLE_BONUS if near_title else ratio

    return {path.frame: compute_fused_ratio(path.frame) for path in candidates}


def _smooth_ratios(ratios: Counter, frames: list[_Path]) -> Counter:
    """Smooth each frame's ratio by adding the weighted ratios of its parent and child frames."""
    smoothed = Counter(ratios)
    for frame in frames[1:]:
        parent = frame.parent.frame
        weight = _NEIGHBOUR_WEIGHT_IN_ARTICLE if parent.article else _NEIGHBOUR_WEIGHT
        smoothed[frame] += (
            weight * ratios[parent] * _compute_smoothing_weight(parent, frame)
        )
        smoothed[parent] += (
            weight * ratios[frame] * _compute_smoothing_weight(frame, parent)
        )
    return smoothed


def _compute_smoothing_weight(source: _Path, target: _Path) -> float:
    """Return the factor that discounts ``source``'s ratios when ``target`` has a higher weight."""
    return source.weight / target.weight if source.weight < target.weight else 1.0


def _compute_tree_distances(origin: _Path, frames: list[_Path]) -> dict[_Path, int]:
    """Return the number of tree edges between ``origin`` and each frame."""
    distances = {origin: 0}
    while origin.parent is not None:
        distances[origin.parent.frame] = distances[origin] + 1
        origin = origin.parent.frame
    for frame in frames:
        if frame not in distances:
            distances[frame] = distances[frame.parent.frame] + 1
    return distances


def _name(element: Element) -> str:
    """Return the first class, or else the id, stripped of digits so numbered elements share a label."""
    names = element.labels[0].split() or [element.labels[1]]
    return "-".join(_WORD_PATTERN.findall(names[0]))
