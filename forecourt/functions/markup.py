"""A lenient parser for finding elements in a page of possibly malformed HTML.

Spark's built-in XML functions require well-formed input, and a regular expression cannot tell
which end tag closes a nested element, so this step runs in Python.
"""

import html
import re
from bisect import bisect_right
from collections import defaultdict
from html.entities import html5
from itertools import count

_MARKUP = re.compile(
    r"""<(?:
        ((?i:(script|style))(?![^\s/>]) | /?[a-zA-Z][^\s/>]*+)  # tag name
        ([^>=]*+ (?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+)>    # attributes; '>' may be quoted
        (?(2)((?:[^<]++ | <(?!/(?i:\2)[\s/>]))*+))              # code, in which nothing is a tag
      | !--.*?(?:-->|\Z)                                        # comment
      | [!?/][^>]*+>                                            # doctype and the like
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+))|)""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&(#\w+;?|\w+;|\w++(?!=))", re.ASCII)
_OVERLONG_CODE_POINT = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SELF_CLOSING = {"/", " /", '"/', "'/"}

# HTML void elements, which have no content or end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

ROOT_ELEMENT = -1


class Page:
    """A parsed HTML page. Each element is identified by the index of its start tag among all tags.

    An end tag closes the nearest open element with the same name, along with any unclosed
    descendants. An element that is never closed extends to the end of the page.
    """

    def __init__(self, markup: str):
        # No tag ends after the last '>'. Scanning that tail would be quadratic on malformed input.
        tail_start = markup.rfind(">") + 1
        parts = _MARKUP.split(markup[:tail_start])
        parts[-1] += markup[tail_start:]
        self._texts, names = parts[0::5], parts[1::5]
        self._attributes = parts[3::5]
        self._code = parts[4::5]
        self._starts = starts = defaultdict(list)
        self._ends = ends = [len(names)] * (len(names) + 1)
        end_tag_stack = [None]
        element_stack = [ROOT_ELEMENT]
        open_counts = defaultdict(int)
        for position, name, attributes in zip(count(), names, self._attributes):
            if name is None:
                continue
            if name == end_tag_stack[-1]:
                open_counts[end_tag_stack.pop()] -= 1
                ends[element_stack.pop()] = position
            elif (name := name.lower())[0] != "/":
                starts[name].append(position)
                if name in _VOID or (attributes and attributes[-2:] in _SELF_CLOSING):
                    ends[position] = position
                else:
                    end_tag_stack.append(end_tag := "/" + name)
                    open_counts[end_tag] += 1
                    element_stack.append(position)
            elif open_counts[name]:
                closed_tag = None
                while closed_tag != name:
                    closed_tag = end_tag_stack.pop()
                    open_counts[closed_tag] -= 1
                    ends[element_stack.pop()] = position

    def find_all(self, tag: str, parent: int = ROOT_ELEMENT) -> list[int]:
        """Return all descendants of `parent` with the given tag name, in document order."""
        starts = self._starts[tag]
        return starts[
            bisect_right(starts, parent) : bisect_right(starts, self._ends[parent])
        ]

    def find(
        self, tag: str, attribute: str, value: str, parent: int = ROOT_ELEMENT
    ) -> int | None:
        """Return the first `tag` element whose `attribute` equals `value`, or None."""
        for element in self.find_all(tag, parent):
            if self.attributes(element).get(attribute) == value:
                return element
        return None

    def attributes(self, element: int) -> dict[str, str]:
        """Return an element's attributes, keyed by lowercase name, with entities decoded."""
        source = self._attributes[element]
        values = {
            name.lower(): double_quoted or single_quoted or unquoted
            for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
                source
            )
        }
        if "&" not in source:
            return values
        return {
            name: _ATTRIBUTE_ENTITY.sub(_decode_attribute_entity, value)
            for name, value in values.items()
        }

    def stretches(self, element: int = ROOT_ELEMENT) -> list[str]:
        """Return the non-empty text nodes within an element, with entities decoded."""
        text_nodes = self._texts[element + 1 : self._ends[element] + 1]
        return [_unescape(text) if "&" in text else text for text in text_nodes if text]

    def text(self, element: int | None) -> str | None:
        """Return an element's text content, or None if `element` is None."""
        return None if element is None else "".join(self.stretches(element))

    def compact_text(self, element: int) -> str:
        """Return an element's text content, trimming whitespace from each text node."""
        return "".join(map(str.strip, self.stretches(element)))

    def code(self, script: int) -> str:
        """Return the raw content of a script element."""
        # The following text node is non-empty only if the page is truncated inside the script.
        return self._code[script] + self._texts[script + 1]


def _unescape(text: str) -> str:
    # Truncate to avoid Python's int conversion limit. Eight digits already exceed any code point.
    return html.unescape(
        _OVERLONG_CODE_POINT.sub(r"&#\1", text) if "&#" in text else text
    )


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode only complete entities in an attribute, so that '&region=1' in a URL is preserved."""
    return _unescape(match[0]) if match[1][0] == "#" or match[1] in html5 else match[0]
