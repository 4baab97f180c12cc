"""Parse web pages into trees of block elements and text runs, and extract per-node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

from nightaudit.llm.words import sizes_to_offsets

_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text. The raw text subset also contains no markup.
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "textarea",
    "title",
    "iframe",
    "noembed",
    "noframes",
)
_INVISIBLE_TAGS = {
    *_RAW_TEXT_TAGS,
    *"audio button canvas datalist noscript object select svg template video".split(),
}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# End tags that also close any blocks still open inside them.
_BLOCK_CLOSING_TAGS = _BLOCK_TAGS | _INVISIBLE_TAGS | {"a"}
# Tag names and attribute tokens, grouped into one model feature (cue) per key. The "furniture" cue
# marks boilerplate.
CUES = {
    "furniture": (
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip "
        "topbar masthead banner footer foot contentinfo copyright legal colophon "
        "aside sidebar side rail widget widgets complementary "
        "related recommended recommendations popular trending teaser "
        "ad ads adsbygoogle advert adverts advertisement advertising "
        "sponsor sponsored promo promotion "
        "cookie cookies consent gdpr notice alert popup modal overlay dialog alertdialog "
        "paywall disclaimer form fieldset search login signup subscribe subscription newsletter "
        "cta share sharing social tags byline meta bio "
        "comment comments reply replies respond responses discussion disqus feedback"
    ),
    "header": "header head top",
    "main": "article main",
    "content": "content post entry story body text prose blog",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre",
    "structure": "ul ol li dl dd dt blockquote figure figcaption hgroup",
    "table": "table caption thead tbody tfoot tr td th",
}
_CUE_BITS = {name: 1 << bit for bit, name in enumerate(CUES)}
_CUE_BY_TOKEN = {
    token: _CUE_BITS[name] for name, tokens in CUES.items() for token in tokens.split()
}
_NAMING_CUE_MASK = (
    _CUE_BITS["furniture"]
    | _CUE_BITS["header"]
    | _CUE_BITS["main"]
    | _CUE_BITS["content"]
)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words that combine with a cue without changing its meaning, as in "sharebar" or "usercomments".
_FILLER_WORDS = (
    "area bar block bottom box container inner item left links list main page panel post reader "
    "right section site slot thread top unit user wrap wrapper"
)
# Modifier classes, such as "has-sidebar", describe an element's contents or topic, not its role.
_MODIFIER_CLASS = re.compile(
    r"^(?:has|with|no|tag|category)-(?!list|cloud|links)|^comments-open$"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMPOUNDS = {
    compound
    for cue in CUES["furniture"].split()
    for affix in f"{_FILLER_WORDS} banner form menu nav notice widget".split()
    for compound in (cue + affix, affix + cue)
}


class Forest:
    """The nodes of a batch of pages in document order. Node ``i``'s subtree is ``[i, stop[i])``.

    Elements without text are omitted. The leaves hold the ``texts``, one per block, with character
    references decoded and whitespace collapsed.
    """

    def __init__(self, pages: Iterable[str | None]) -> None:
        nodes: list[list[int]] = []
        self.texts: list[str | None] = []
        roots = []
        for html in pages:
            roots.append(len(nodes))
            _Parser(nodes, self.texts).read(html or "")
        columns = np.array(nodes, np.int64).reshape(-1, 8).T
        self.parent, self.stop, self.depth, self.cues, self.kind = columns[:5]
        self.chars, self.link_chars, self.tags = columns[5:]
        self.roots = np.array(roots, np.int64)
        self.root = np.repeat(self.roots, self.stop[self.roots] - self.roots)
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(
            by_depth, np.flatnonzero(np.diff(self.depth[by_depth])) + 1
        )[1:]

    def __len__(self) -> int:
        return len(self.parent)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.stop] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestor = np.where(mask, np.arange(len(self)), self.parent)
        while not np.array_equal(next_ancestor := ancestor[ancestor], ancestor):
            ancestor = next_ancestor
        return ancestor

    def features(self) -> np.ndarray:
        """Return a feature row per node: cues, depth, subtree densities, siblings and position."""
        node = np.arange(len(self))
        parent = self.parent
        root = self.root
        has_cue = {name: self.cues & bit > 0 for name, bit in _CUE_BITS.items()}
        is_text = self.chars > 0
        num_chars = np.maximum(self.below(self.chars), 1)
        num_blocks = np.maximum(self.below(is_text), 1)
        link_density = self.below(self.link_chars) / num_chars
        text_fraction = num_chars / num_chars[root]
        num_titles = self.below(has_cue["title"])
        num_mains = self.below(has_cue["main"]) - has_cue["main"]

        header = self.nearest(has_cue["header"])
        main = self.nearest(has_cue["main"] & ~has_cue["furniture"])
        content = self.nearest(has_cue["main"] | has_cue["content"])
        under_boilerplate_cue = self.nearest(has_cue["furniture"]) != root

        # A cue such as "sidebar-layout" does not indicate boilerplate on a wrapper around the
        # headline, the article or the whole page. If a headline exists outside all such cues, other
        # titles are treated as captions.
        is_headline = (
            has_cue["title"]
            & (content != root)
            & (header <= content)
            & ~under_boilerplate_cue
        )
        is_wrapper = (num_titles > 0) & (self.below(is_headline)[root] == 0)
        is_wrapper |= has_cue["content"] & (has_cue["main"] | (num_mains > 0))
        is_wrapper |= (text_fraction == 1) & (self.below(has_cue["furniture"]) > 2)
        boilerplate = self.nearest(
            has_cue["furniture"] & (~is_wrapper | (link_density > 0.5))
        )
        in_boilerplate = boilerplate != root

        # Attribute prose to its nearest container, skipping paragraphs, lists and table rows.
        is_fragment = (
            is_text
            | (self.cues & ~_NAMING_CUE_MASK & ~_CUE_BITS["table"] > 0)
            | (num_blocks == 1)
        )
        is_fragment |= has_cue["table"] & (
            self.below(has_cue["paragraph"] | has_cue["title"]) == 0
        )
        container = self.nearest(~is_fragment | (has_cue["main"] & ~is_text))
        prose_chars = (self.chars - self.link_chars) * ~in_boilerplate
        container_prose = np.bincount(container, prose_chars, len(self))
        max_prose = _group_max(container_prose, root)
        top_candidate = _group_max(
            np.where(container_prose == max_prose, node, 0), root
        )
        common_ancestor = self.nearest(
            (node <= top_candidate) & (top_candidate < self.stop)
        )
        char_offsets = sizes_to_offsets(self.chars)

        sibling_groups = np.unique(
            parent << 32 | self.kind, return_inverse=True, return_counts=True
        )
        element = np.where(is_text, parent, node)
        columns = [
            is_text,
            self.depth,
            *(mask | mask[element] for mask in has_cue.values()),
            in_boilerplate,
            text_fraction[boilerplate],
            under_boilerplate_cue,
            header != root,
            np.where(header != root, link_density[header], -1),
            main != root,
            content != root,
            num_mains[root] > 0,
            num_mains > 0,
            num_mains[main] > 0,
            num_titles > 0,
            num_titles[container] > 0,
            num_titles[main] > 0,
            num_titles[root],
            num_titles[common_ancestor] > 0,
            num_chars,
            num_chars / num_blocks,
            num_chars / np.maximum(self.below(self.tags), 1),
            link_density,
            text_fraction,
            self.below(prose_chars) / np.maximum(self.below(prose_chars)[root], 1),
            link_density[parent[element]],
            link_density[container],
            link_density[np.minimum(container + 1, self.stop[container] - 1)],
            num_blocks[container],
            np.bincount(parent, minlength=len(self))[parent[element]],
            sibling_groups[2][sibling_groups[1]][element],
            sibling_groups[2][sibling_groups[1]][container],
            num_chars[element] / _group_max(num_chars, parent)[element],
            container_prose[container] / np.maximum(max_prose, 1),
            container == top_candidate,
            self.kind[container] == self.kind[top_candidate],
            common_ancestor == node,
            self.depth[top_candidate] - self.depth[common_ancestor],
            self.depth - self.depth[common_ancestor],
            link_density[common_ancestor],
            np.sign(node - top_candidate) * (common_ancestor != top_candidate),
            (char_offsets[node] - char_offsets[root]) / num_chars[root],
            sizes_to_offsets(has_cue["title"])[self.stop]
            - sizes_to_offsets(has_cue["title"])[root],
            sizes_to_offsets(has_cue["title"])[self.stop[root]]
            - sizes_to_offsets(has_cue["title"])[self.stop],
        ]
        return np.array(columns, np.float32).T


def _group_max(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    maxima = np.zeros(len(values), values.dtype)
    np.maximum.at(maxima, group_ids, values)
    return maxima[group_ids]


class _Parser(HTMLParser):
    """Append one page's nodes, using an explicit stack to handle any depth and malformed HTML."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self, nodes: list[list[int]], texts: list[str | None]) -> None:
        super().__init__()
        self._nodes, self._texts = nodes, texts
        # Stack of open elements: (tag, block node index, is invisible, inline cues).
        self._open = [("", len(nodes), False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._start_run()
        nodes.append([len(nodes), 0, 0, 0, 0, 0, 0, 0])
        texts.append(None)

    def read(self, html: str) -> None:
        self.feed(html)
        self.close()
        self._close_to(1)
        self._end_run()
        self._nodes[self._open[0][1]][1] = len(self._nodes)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS or tag in _BLOCK_TAGS:
            self.handle_starttag(tag, attrs)
            self._close(tag)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._run_tags += 1
        if tag in _VOID_TAGS:
            self._breaks += tag == "br"
            if tag == "hr" or self._breaks > 1:
                self._end_run()
            elif tag == "br":
                self._run.append(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        if (
            tag == "a"
            and "href" not in attributes
            and attributes.keys() & {"name", "id"}
        ):
            # Named anchors are not links, and are often left unclosed.
            return
        names, cues, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", 0, False)
        )
        if tag in _BLOCK_TAGS:
            self._end_run()
            self._close_implied(tag)
        _, block, parent_invisible, inline_cues = self._open[-1]
        if tag in _BLOCK_TAGS:
            cues = 0 if tag == "body" else cues | _CUE_BY_TOKEN.get(tag, 0)
            kind = hash((tag, names.strip("0123456789 "))) & 0xFFFFFFFF
            self._nodes.append(
                [block, 0, self._nodes[block][2] + 1, cues, kind, 0, 0, 1]
            )
            self._texts.append(None)
            block = len(self._nodes) - 1
            cues = 0
            inline_cues = 0
        inline_cues |= 0 if tag == "html" else cues
        self._open.append(
            (
                tag,
                block,
                parent_invisible or is_hidden or tag in _INVISIBLE_TAGS,
                inline_cues,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # Browsers treat </br> as a line break and an unmatched </p> as an empty paragraph.
        if tag == "br":
            self.handle_starttag(tag, [])
        elif tag == "p" and not self._open_tags[tag]:
            self._end_run()
        else:
            self._close(tag)

    def _close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        stack_idx = len(self._open) - 1
        while self._open[stack_idx][0] != tag:
            if (
                self._open[stack_idx][0] in _BLOCK_TAGS
                and tag not in _BLOCK_CLOSING_TAGS
            ):
                return
            stack_idx -= 1
        self._close_to(stack_idx)

    def handle_data(self, data: str) -> None:
        _, _, is_invisible, inline_cues = self._open[-1]
        if is_invisible:
            return
        self._run.append(data)
        if not data.isspace():
            self._breaks = 0
            self._run_cues &= inline_cues
            self._run_links += len(data.strip()) if self._open_tags["a"] else 0

    def _close_implied(self, tag: str) -> None:
        self._close("p")
        while tag in _IMPLIED_END_TAGS:
            stack_idx = len(self._open) - 1
            while stack_idx and self._open[stack_idx][0] not in _BLOCK_TAGS:
                stack_idx -= 1
            if self._open[stack_idx][0] not in _IMPLIED_END_TAGS[tag]:
                return
            self._close_to(stack_idx)

    def _close_to(self, stack_idx: int) -> None:
        while len(self._open) > stack_idx:
            tag, block, _, _ = self._open[-1]
            if tag in _BLOCK_TAGS:
                self._end_run()
                self._nodes[block][1] = len(self._nodes)
                if block == len(self._nodes) - 1:
                    del self._nodes[block], self._texts[block]
            self._open.pop()
            self._open_tags[tag] -= 1

    def _start_run(self) -> None:
        self._run: list[str] = []
        self._run_cues, self._run_links, self._run_tags, self._breaks = (
            _NAMING_CUE_MASK,
            0,
            0,
            0,
        )

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            block = self._open[-1][1]
            stop = len(self._nodes) + 1
            depth = self._nodes[block][2] + 1
            link_chars = min(self._run_links, len(text))
            self._nodes.append(
                [
                    block,
                    stop,
                    depth,
                    self._run_cues,
                    0,
                    len(text),
                    link_chars,
                    self._run_tags,
                ]
            )
            self._texts.append(text)
        self._start_run()


def _parse_attributes(attributes: dict[str, str]) -> tuple[str, int, bool]:
    """Return an element's joined class, role, itemprop and id, its cue bitmask and hidden flag."""
    names = " ".join(
        attributes.get(name, "") for name in ("class", "role", "itemprop", "id")
    )
    cues = _CUE_BITS["furniture"] if attributes.get("aria-hidden") == "true" else 0
    for name in names.split():
        if not _MODIFIER_CLASS.match(name):
            for token in map(str.lower, _TOKEN.findall(name)):
                cues |= (
                    _CUE_BITS["furniture"]
                    if token in _COMPOUNDS
                    else _CUE_BY_TOKEN.get(token, 0)
                )
    is_hidden = "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )
    return names, cues & _NAMING_CUE_MASK, is_hidden
