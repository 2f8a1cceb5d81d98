"""Extract the main text of web pages using their line-block distribution.

After markup is stripped, most of a page's lines are blank or short. A sliding-window sum of line
lengths measures text density, which rises where prose starts and drops to zero where it ends. The
article runs from the first dense span to the last. Lines that are mostly links add little or
nothing to the density, but are kept if they fall within the article.
"""

from collections import Counter
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from ticklane.llm.batches import as_strings, map_text_slices
from ticklane.llm.html_lines import Element, Line, strip_markup

WINDOW_LINES = 5
DENSITY_THRESHOLD_CHARS = 80

_HEADLINE_WEIGHT = 4
# Allow for a byline and a summary between the headline and the body.
_LINES_BELOW_HEADLINE = 2


def with_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> DataFrame:
    """Add or replace ``text`` with the article extracted from ``html``, one line per block.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce empty text; unclosed tags and truncated pages are parsed on a
    best-effort basis. Each page is processed independently with no length limit, so there is no
    shuffle and duplicate rows are preserved. Other columns pass through.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, window, surge) for page in as_strings(batch)],
            pa.string(),
        )

    return pages.withColumn("text", map_text_slices(extract_batch, "string", "html"))


def extract_main_text(
    page: str, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Extract the article text from a single page.

    Unlabelled sidebars and comments can also be dense, so the highest-scoring span is first used to
    select the article's container, unless the page declares one. The result runs from the first
    dense span to the last within that container.
    """
    lines, elements = strip_markup(page)
    root = _find_declared_article(elements) or elements[0]
    lines = _lines_within(root, lines, elements)
    if root.tag != "article" and (spans := find_dense_spans(lines, window, surge)):
        lines = _select_main_container_lines(
            spans, lines, _map_blocks_to_containers(lines, elements)
        )
    spans = find_dense_spans(lines, window, surge)
    article_lines = lines[spans[0].start : spans[-1].stop] if spans else []
    return "\n".join(line.text for line in article_lines if line.text)


def find_dense_spans(lines: list[Line], window: int, surge: int) -> list[slice]:
    """Return the spans of lines whose text density reaches the ``surge`` threshold.

    A span starts where the rolling sum becomes positive and ends where it returns to zero. If the
    page never reaches the threshold, its peak density is used instead. A headline always meets the
    threshold. Trailing zero-weight lines, such as a menu below the text, are excluded.
    """
    weights = [max(line.weight, surge * line.is_headline) for line in lines]
    prefix_sums = [0] * window + list(accumulate(weights))
    densities = [prefix_sums[i + window] - prefix_sums[i] for i in range(len(lines))]
    threshold = max(1, min(surge, max(densities, default=0)))
    runs = (
        list(run)
        for _, run in groupby(range(len(lines)), key=lambda i: densities[i] > 0)
    )
    dense_runs = (run for run in runs if any(densities[i] >= threshold for i in run))
    return [slice(run[0], max(i for i in run if weights[i]) + 1) for run in dense_runs]


def _find_declared_article(elements: list[Element]) -> Element | None:
    """Return the element marked up as the main article, or None if it is missing or ambiguous."""
    declared = [element for element in elements if element.is_article]
    articles = [element for element in declared if element.tag == "article"]
    for candidates in (articles, declared):
        if with_headline := [element for element in candidates if element.has_headline]:
            return max(with_headline, key=lambda element: element.chars)
    return next((group[0] for group in (articles, declared) if len(group) == 1), None)


def _select_main_container_lines(
    spans: list[slice], lines: list[Line], containers: dict[Element, Element]
) -> list[Line]:
    """Return the lines of the container with the most text in one span, starting at its headline.

    Containers with a headline score higher. Matching sibling sections are also included.
    """
    headline_containers = {containers[line.block] for line in lines if line.is_headline}
    scores = Counter()
    for span_index, span in enumerate(spans):
        for _, block, weight in filter(lambda line: line.weight, lines[span]):
            factor = _HEADLINE_WEIGHT if containers[block] in headline_containers else 1
            scores[span_index, containers[block]] += factor * weight
    _, best = max(scores, key=scores.get)
    n_lines = Counter(containers[block] for _, block, weight in lines if weight)

    def is_main_content(container: Element) -> bool:
        if container.tag == "section":
            return container.parent is best or container.kind == best.kind
        is_sibling = (
            container.kind == best.kind
            and best.css_class != ""
            and n_lines[container] > 1
        )
        return container is best or is_sibling

    indices = [
        i
        for i, (_, block, weight) in enumerate(lines)
        if weight and is_main_content(containers[block])
    ]
    preceding = [i for i in range(indices[0]) if lines[i].weight][
        -_LINES_BELOW_HEADLINE - 1 :
    ]
    headlines = [
        i for i in preceding if lines[i].is_headline and best not in headline_containers
    ]
    return lines[max(headlines, default=indices[0]) : indices[-1] + 1]


def _map_blocks_to_containers(
    lines: list[Line], elements: list[Element]
) -> dict[Element, Element]:
    """Map each weighted block to its container, treating single-line wrappers as paragraphs."""
    n_lines = Counter(block.container for _, block, weight in lines if weight)
    for element in reversed(elements[1:]):
        n_lines[element.parent] += n_lines[element]
    n_same_kind = Counter(element.kind for element, n in n_lines.items() if n == 1)
    containers = {}
    for block in {block for _, block, weight in lines if weight}:
        container = block.container
        is_wrapper = block is container or n_same_kind[container.kind] > 1
        if is_wrapper and n_lines[container] == 1 and container.parent:
            container = container.parent.container
        containers[block] = (
            container.parent.container if container.tag == "table" else container
        )
    return containers


def _lines_within(
    root: Element, lines: list[Line], elements: list[Element]
) -> list[Line]:
    subtree = {root}
    for element in elements:
        if element.parent in subtree:
            subtree.add(element)
    return [line for line in lines if line.block in subtree]
