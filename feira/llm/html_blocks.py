"""Text blocks of web pages, in page order, with the elements that hold them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^<>]*>", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is no text of the page: the first ones hold no markup either.
RAW = {"script", "style", "title", "textarea", "iframe"}
HIDDEN = {"template", "svg", "object", "select"}
# Elements that stand within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that end an open one of the same kind.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CLOSES_P = {"article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3",
             "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}
_HOLDERS = {"table", "ul", "ol", "dl", "div", "section", "article", "body"}
NEAREST = 64  # enclosing elements whose names a block gets


@dataclass
class Block:
    """A stretch of text without a break, the names around it, and how much of it is links."""

    text: str
    path: list[str]
    linked: float


def page_blocks(page: str) -> list[Block]:
    """Blocks of a page that hold text.

    Character references are decoded, and white space within a block becomes
    one space.  Names are those of the nearest enclosing elements and the words
    of their classes, ids and roles.  Broken markup loses no text: a hidden
    element that closes itself or has no end hides nothing, one whose end comes
    after that of its parent hides what is inside the parent, and a script
    without an end lasts until the next end of any element.
    """
    blocks: list[Block] = []
    open_: list[tuple[str, list[str]]] = []
    texts: list[str] = []
    kinds_open: Counter[str] = Counter()
    last_end: dict[str, int] = {}
    hidden: list[str] = []  # the open hidden element and those within it
    linked = at = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            path = [name for _, names in open_[-NEAREST:] for name in names]
            blocks.append(Block(text, path, min(1.0, linked / len(text))))
        texts.clear()
        linked = 0

    def ends_later(name: str) -> bool:
        if name not in last_end:
            last_end[name] = lower.rfind(f"</{name}")
        return last_end[name] >= at

    def leave(kinds: set[str], within: set[str]) -> None:
        if not any(kinds_open[x] for x in kinds):
            return
        for k in range(len(open_) - 1, -1, -1):
            if open_[k][0] in kinds:
                kinds_open.subtract(name for name, _ in open_[k:])
                del open_[k:]
                return
            if open_[k][0] in within:
                return

    lower = page.lower() if page.isascii() else re.sub("[A-Z]+", lambda x: x[0].lower(), page)
    while found := _MARKUP.search(page, at):
        if found.start() > at and not hidden:
            texts.append(text := html.unescape(page[at:found.start()]))
            linked += len(text) if in_link else 0
        at = found.end()
        if not found[2]:
            continue
        name, closing, alone = found[2].lower(), bool(found[1]), found[3].endswith("/")
        if hidden:
            if not closing:
                if not alone and name not in EMPTY:
                    hidden.append(name)
                continue
            if name in hidden:
                while hidden.pop() != name:
                    pass
                continue
            if not kinds_open[name]:
                continue
            hidden.clear()
        if name in RAW and not closing and not alone:
            end = lower.find(f"</{name}" if ends_later(name) else "</", at)
            at = len(page) if end < 0 else end
            continue
        if name in RAW or name in HIDDEN:
            if name in HIDDEN and not closing and not alone and ends_later(name):
                hidden.append(name)
            continue
        if name == "a":
            in_link = not closing
        if name in INLINE:
            if name == "br":
                texts.append(" ")
            continue
        close_block()
        in_link = False
        if closing:
            leave({name}, set())
        elif name not in EMPTY:
            leave(SIBLINGS.get(name, set()) | ({"p"} if name in _CLOSES_P else set()), _HOLDERS)
            names = [name]
            for x in _NAMES.findall(found[3]):
                names += (part.lower() for part in _PARTS.findall("".join(x)))
            open_.append((name, names))
            kinds_open[name] += 1
    if not hidden:
        texts.append(html.unescape(page[at:]))
    close_block()
    return blocks
