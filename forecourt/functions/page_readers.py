"""Parsers that extract raw strings from a single page for Spark to validate, join and merge.

The embedded JSON is also parsed here: the page is already in Python, and Spark's JSON functions
reformat numbers and accept trailing text after a document.
"""

from collections.abc import Sequence
from itertools import count, repeat
from operator import itemgetter

from forecourt.functions.json_text import RawNumber, read_json, write_json
from forecourt.functions.markup import Page
from forecourt.schema import DOCUMENT_PATHS, DOCUMENT_ROOT, SECTIONS

# Attribute values used to select elements on the site's pages.
HEADER_ID = "list-header-title"
PAGINATION_CLASS = "pagination-item"
TITLE_LINK_CLASS = "ListItem_title__ndA4s"
POWER_ID = "VehicleDetails-speedometer"
DATA_SCRIPT = {"id": "__NEXT_DATA__", "type": "application/json"}

SEARCH_PART_TYPES = {
    "header": "string",
    "page_labels": "array<string>",
    "guids": "array<string>",
    "cards": """array<struct<
        guid string, make string, model string, price string, mileage string,
        href string, title string, power string
    >>""",
}
DETAIL_PART_TYPES = {
    "pairs": "array<struct<section string, label string, value string, pair_no int>>",
    "shapes": "array<struct<path string, json_type string>>",
}


def get_document_types(columns: Sequence[str]) -> dict[str, str]:
    """Return the Spark types of the document fields `read_detail_page` extracts for `columns`."""
    return {
        "script_state": "string",
        "document": f"struct<{', '.join(f'{name} string' for name in dict.fromkeys(columns))}>",
        "zero_or_false": "array<string>",
        "has_string_id": "boolean",
        "has_raw_data": "boolean",
    }


def read_search_page(markup: str, parts: Sequence[str]) -> dict:
    """Extract the requested parts of a probe or result page; see `SEARCH_PART_TYPES`."""
    page = Page(markup)
    result = {}
    if "header" in parts:
        result["header"] = page.text(page.find("h1", "data-testid", HEADER_ID))
    if "page_labels" in parts:
        result["page_labels"] = [
            page.text(button)
            for item in page.find_all("li")
            if PAGINATION_CLASS in page.attributes(item).get("class", "").split()
            for button in page.find_all("button", item)
        ]
    if "guids" in parts:
        result["guids"] = [
            page.attributes(card).get("data-guid") for card in page.find_all("article")
        ]
    if "cards" in parts:
        result["cards"] = [_parse_card(page, card) for card in page.find_all("article")]
    return result


def read_detail_page(markup: str, columns: Sequence[str], parts: Sequence[str]) -> dict:
    """Extract the requested columns and parts; see `get_document_types` and `DETAIL_PART_TYPES`."""
    page = Page(markup)
    result = {"pairs": _extract_section_pairs(page)} if "pairs" in parts else {}
    if columns or "shapes" in parts:
        result["script_state"], document = _extract_document(page)
        result |= _extract_document_values(document, columns)
        if "shapes" in parts:
            result["shapes"] = _collect_path_types(document)
    return result


def _parse_card(page: Page, card: int) -> tuple:
    get_attribute = page.attributes(card).get
    href = None
    for link in map(page.attributes, page.find_all("a", card)):
        if TITLE_LINK_CLASS in link.get("class", "").split():
            href = link.get("href")
            break
    headings = page.find_all("h2", card)
    return (
        *map(
            get_attribute,
            ("data-guid", "data-make", "data-model", "data-price", "data-mileage"),
        ),
        href,
        page.text(headings[0]).strip() if headings else None,
        page.text(page.find("span", "data-testid", POWER_ID, card)),
    )


def _extract_section_pairs(page: Page) -> list[tuple]:
    """Return the last pair per section and label, ordered by `SECTIONS` and then page position."""
    sections = {
        page.attributes(el).get("data-cy"): el for el in page.find_all("section")[::-1]
    }
    pairs = []
    for name in SECTIONS:
        if name not in sections:
            continue
        labels = map(page.compact_text, page.find_all("dt", sections[name]))
        values = map(page.compact_text, page.find_all("dd", sections[name]))
        last_pair_by_label = {
            pair[1]: pair for pair in zip(repeat(name), labels, values, count(1))
        }
        pairs += sorted(last_pair_by_label.values(), key=itemgetter(3))
    return pairs


_SCALARS = {str, int, RawNumber, bool}
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    RawNumber: "number",
    bool: "boolean",
    type(None): "null",
}
_ROOT_PATH_SEGMENTS = DOCUMENT_ROOT.split(".")
_PATH_SEGMENTS = {
    column: path.replace("[", ".[").split(".")
    for column, path in DOCUMENT_PATHS.items()
}


def _extract_document(page: Page) -> tuple[str, object]:
    """Return the parse status of the page's last data script and the ad document it contains."""
    for script in reversed(page.find_all("script")):
        if DATA_SCRIPT.items() <= page.attributes(script).items():
            try:
                data = read_json(page.code(script))
            except ValueError:
                return "bad_json", None
            return "valid", _get_at_path(data, _ROOT_PATH_SEGMENTS)
    return "no_json", None


def _get_at_path(value: object, segments: Sequence[str]) -> object:
    """Return the value at a path, or None if any segment is missing, null or of the wrong type."""
    try:
        for segment in segments:
            value = value[0 if segment == "[0]" and type(value) is list else segment]
    except (LookupError, TypeError):
        return None
    return value


def _extract_document_values(document: object, columns: Sequence[str]) -> dict:
    """Extract `columns` as strings, with flags for lost type information such as 0 vs. "0"."""
    values = {
        column: _get_at_path(document, _PATH_SEGMENTS[column]) for column in columns
    }
    if "model_orig" in values and values["model_orig"] in (None, ""):
        values["model_orig"] = _get_at_path(
            document, _PATH_SEGMENTS["model_orig_details"]
        )
    zero_or_false = [column for column, value in values.items() if value == 0]

    description = values.pop("description", None)
    options = values.pop("options", None)
    strings = {
        column: str(value)
        for column, value in values.items()
        if type(value) in _SCALARS
    }
    if description and isinstance(description, str):
        strings["description"] = " ".join(Page(description).stretches())
    if options and isinstance(options, dict | list):
        strings["options"] = write_json(options)
    return {
        "document": strings,
        "zero_or_false": zero_or_false,
        "has_string_id": isinstance(
            _get_at_path(document, _PATH_SEGMENTS["record_id"]), str
        ),
        "has_raw_data": bool(_get_at_path(document, ["vehicle", "rawData"])),
    }


def _collect_path_types(document: object) -> list[tuple[str, str]]:
    """Return the distinct (path, JSON type) pairs in the document, sorted."""
    path_types = set()
    stack = list(document.items()) if isinstance(document, dict) else []
    while stack:
        path, value = stack.pop()
        path_types.add((path, _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return sorted(path_types)
