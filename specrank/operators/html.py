"""Per-page HTML helper: build a light element tree and read catalogue texts.

This is the one piece of per-row Python in the library. It runs inside
``mapInArrow`` tasks (see ``specrank.operators.extract``), parses a page
once, and answers a fixed set of questions: anchors inside link
containers, texts of titled elements, labelled values and the first
element containing a phrase. Everything it returns is raw text; cleaning
and typing happen in Spark expressions.

Element text follows the usual browser-library rules: entities decoded,
inline tags flattened (``cm<sup>3</sup>`` reads ``cm3``), runs of ASCII
white space collapsed to one space, a space before block elements and
``<br>``, and the result trimmed. Non-breaking spaces are kept as they
are. Script and style contents are not text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))
BLOCK_TAGS = frozenset(
    """address article aside blockquote body center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li
    main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Start tags that close an open <p>, as in HTML tree construction.
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p
    pre section summary table ul""".split()
)
# Elements that stop the search for an open <p> to close.
P_SCOPE_STOPS = frozenset("applet caption html table td th marquee object template button".split())

_WS = re.compile(r"[ \t\n\r\f]+")


class Element:
    """An element: tag, attributes, parent and children (elements or text)."""

    __slots__ = ("tag", "attrs", "parent", "children", "_classes")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None = None) -> None:
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list = []
        self._classes: frozenset[str] | None = None

    @property
    def classes(self) -> frozenset[str]:
        if self._classes is None:
            raw = self.attrs.get("class")
            self._classes = frozenset(raw.split()) if raw else frozenset()
        return self._classes

    def element_children(self) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element)]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _close_p(self) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag == "p":
                del self.stack[i:]
                return
            if tag in P_SCOPE_STOPS:
                return

    def _append(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        return self.open(tag, {k: ("" if v is None else v) for k, v in attrs}, False)

    def open(self, tag: str, attrs: dict[str, str], void: bool) -> Element:
        """Add an element; it stays open unless it is void or ``void`` is set."""
        if tag in CLOSES_P:
            self._close_p()
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "li":
                    del self.stack[i:]
                    break
                if t in ("ul", "ol"):
                    break
        parent = self.stack[-1]
        el = Element(tag, attrs, parent)
        parent.children.append(el)
        if not void and tag not in VOID_TAGS:
            self.stack.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        self._append(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self.open(tag, {k: ("" if v is None else v) for k, v in attrs}, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        top = self.stack[-1]
        if top.tag in RAW_TEXT_TAGS:
            return
        top.children.append(data)


def parse_with_stdlib(html: str | None) -> Element:
    """Element tree built with the standard library's ``html.parser``."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
    builder.close()
    return builder.root


# One markup token: a comment (closed or running to the end), a declaration
# or processing instruction, an end tag, or a start tag whose quoted
# attribute values may contain '>'. A '<' that starts none of these is text.
_MARKUP = re.compile(
    r"<(?:!--(?:.*?)--(?:!)?>|!--.*\Z|[!?][^>]*>"
    r"|/([a-zA-Z][^\t\n\r\f />\x00]*)[^>]*>"
    r"|([a-zA-Z][^\t\n\r\f />\x00]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>)",
    re.S,
)
_ATTR = re.compile(r"""([^\s/>="']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_RAW_END = {t: re.compile(rf"</{t}(?=[\t\n\r\f />])", re.I) for t in RAW_TEXT_TAGS}


def _attrs(raw: str) -> dict[str, str]:
    if not raw or "=" not in raw and not raw.strip():
        return {}
    out: dict[str, str] = {}
    for name, value in _ATTR.findall(raw):
        name = name.lower()
        if name in out:
            continue
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        out[name] = unescape(value) if "&" in value else value
    return out


def parse(html: str | None) -> Element:
    """Element tree of a page; truncated or malformed markup is tolerated.

    A single regular-expression pass over the markup, building the same
    tree as ``parse_with_stdlib`` (same void elements, implied ends of
    ``<p>`` and ``<li>``, stray end tags ignored, script and style contents
    skipped) at a fraction of the cost.
    """
    builder = _TreeBuilder()
    if not html:
        return builder.root
    pos = 0
    n = len(html)
    search = _MARKUP.search
    while pos < n:
        m = search(html, pos)
        if m is None:
            builder.handle_data(_text(html[pos:]))
            break
        if m.start() > pos:
            builder.handle_data(_text(html[pos : m.start()]))
        pos = m.end()
        end_tag, start_tag, raw_attrs = m.groups()
        if end_tag is not None:
            builder.handle_endtag(end_tag.lower())
        elif start_tag is not None:
            tag = start_tag.lower()
            closed = raw_attrs.rstrip().endswith("/")
            builder.open(tag, _attrs(raw_attrs), closed)
            if closed:
                continue
            if tag in RAW_TEXT_TAGS:
                close = _RAW_END[tag].search(html, pos)
                if close is None:
                    break
                pos = close.start()
    return builder.root


def _text(raw: str) -> str:
    return unescape(raw) if "&" in raw else raw


def iter_elements(root: Element):
    """Elements in document order."""
    stack = [iter(root.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Element):
                yield child
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def _append_normalised(out: list[str], text: str) -> None:
    collapsed = _WS.sub(" ", text)
    if not collapsed:
        return
    if collapsed.startswith(" ") and (not out or out[-1].endswith(" ")):
        collapsed = collapsed[1:]
    if collapsed:
        out.append(collapsed)


def _ends_with_space(out: list[str]) -> bool:
    return bool(out) and out[-1].endswith(" ")


def _trim(text: str) -> str:
    return text.strip(" \t\n\r\f")


def own_text(el: Element) -> str:
    """Text of the element's direct text children."""
    out: list[str] = []
    for child in el.children:
        if isinstance(child, str):
            _append_normalised(out, child)
        elif child.tag == "br" and not _ends_with_space(out):
            out.append(" ")
    return _trim("".join(out))


def text(el: Element) -> str:
    """Text of the element and all its descendants."""
    out: list[str] = []
    stack = [iter(el.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                _append_normalised(out, child)
            else:
                if out and (child.tag in BLOCK_TAGS or child.tag == "br") and not _ends_with_space(out):
                    out.append(" ")
                stack.append(iter(child.children))
                break
        else:
            stack.pop()
    return _trim("".join(out))


def next_element_sibling(el: Element) -> Element | None:
    if el.parent is None:
        return None
    siblings = el.parent.element_children()
    i = siblings.index(el)
    return siblings[i + 1] if i + 1 < len(siblings) else None


# --- questions ----------------------------------------------------------------


@dataclass(frozen=True)
class LabelSpec:
    """A labelled value: a ``div`` whose own text matches ``label`` and the
    value elements reached from it by ``shape``.

    ``match`` is ``"exact"`` (own text equals the label, case-sensitive) or
    ``"contains"`` (case-insensitive substring of the own text). Shapes:

    * ``spec``: next sibling ``div`` > ``span.dt-param-value`` directly
      preceded by ``span.dt-param-edit``
    * ``plain``: next sibling ``div`` > ``span.dt-param-value``
    * ``report``: next sibling ``div.sateh-right`` > ``div.satehr-small``
    * ``badge``: next sibling ``span`` > ``div.badge``
    """

    key: str
    label: str
    match: str
    shape: str


def _shape_values(label_div: Element, shape: str) -> list[Element]:
    sib = next_element_sibling(label_div)
    if sib is None:
        return []
    if shape in ("spec", "plain"):
        if sib.tag != "div":
            return []
        kids = sib.element_children()
        found = []
        for i, k in enumerate(kids):
            if k.tag != "span" or "dt-param-value" not in k.classes:
                continue
            if shape == "spec":
                prev = kids[i - 1] if i > 0 else None
                if prev is None or prev.tag != "span" or "dt-param-edit" not in prev.classes:
                    continue
            found.append(k)
        return found
    if shape == "report":
        if sib.tag != "div" or "sateh-right" not in sib.classes:
            return []
        return [k for k in sib.element_children() if k.tag == "div" and "satehr-small" in k.classes]
    if shape == "badge":
        if sib.tag != "span":
            return []
        return [k for k in sib.element_children() if k.tag == "div" and "badge" in k.classes]
    raise ValueError(f"unknown shape {shape!r}")


@dataclass(frozen=True)
class PageQuestions:
    """What to read from each page.

    ``containers``: div classes whose anchors (at any depth) are links.
    ``titled``: (tag, class) whose texts are collected.
    ``labels``: labelled values.
    ``containing``: (key, tag, phrase): full text of the first such element
    whose text contains the phrase, case-insensitively.
    """

    containers: tuple[str, ...]
    titled: tuple[tuple[str, str], ...]
    labels: tuple[LabelSpec, ...]
    containing: tuple[tuple[str, str, str], ...]


def answer(html: str | None, q: PageQuestions) -> dict:
    """All answers for one page, as plain Python values."""
    root = parse(html)
    links: list[dict] = []
    titles: dict[str, list[str]] = {f"{t}.{c}": [] for t, c in q.titled}
    values: list[dict] = []
    first: dict[str, str | None] = {k: None for k, _, _ in q.containing}
    containers = set(q.containers)
    exact: dict[str, list[LabelSpec]] = {}
    for spec in q.labels:
        if spec.match == "exact":
            exact.setdefault(spec.label, []).append(spec)
    contains = [(spec.label.lower(), spec) for spec in q.labels if spec.match != "exact"]
    for el in iter_elements(root):
        tag = el.tag
        if tag == "a":
            box = _innermost_container(el, containers)
            if box is not None:
                links.append({"container": box, "href": el.attrs.get("href", "")})
        if q.titled and "class" in el.attrs:
            cls = el.classes
            for t, c in q.titled:
                if tag == t and c in cls:
                    titles[f"{t}.{c}"].append(text(el))
        if tag == "div" and q.labels:
            own = own_text(el)
            if own:
                hits = list(exact.get(own, ()))
                low = own.lower()
                hits += [spec for label, spec in contains if label in low]
                for spec in sorted(hits, key=q.labels.index) if len(hits) > 1 else hits:
                    for v in _shape_values(el, spec.shape):
                        values.append({"key": spec.key, "text": text(v)})
        for key, t, phrase in q.containing:
            if first[key] is None and tag == t:
                full = text(el)
                if phrase.lower() in full.lower():
                    first[key] = full
    return {"links": links, "titles": titles, "values": values, "first": first}


def _innermost_container(el: Element, containers: set[str]) -> str | None:
    node = el.parent
    while node is not None:
        if node.tag == "div" and "class" in node.attrs:
            for c in node.attrs["class"].split():
                if c in containers:
                    return c
        node = node.parent
    return None
