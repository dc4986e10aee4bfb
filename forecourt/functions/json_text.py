"""Parse and serialize JSON of any nesting depth, preserving numeric literals of any length."""

import json
import re

_SPACE = re.compile(r"[ \t\n\r]*")
_CLOSING = {dict: "}", list: "]"}
_quoted = json.JSONEncoder(ensure_ascii=False).encode


class RawNumber(float):
    """A number that preserves its original literal, such as 1.50 or 1e3."""

    def __init__(self, spelling: str):
        self.spelling = spelling

    def __str__(self) -> str:
        return self.spelling


def read_json(text: str) -> object:
    """Parse `text` as JSON. Raises ValueError unless the entire input is valid."""
    decoder = json.JSONDecoder(
        parse_int=_parse_int, parse_float=RawNumber, parse_constant=_reject_constant
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        return _parse_iteratively(text, decoder)


def write_json(value: object) -> str:
    """Serialize a value returned by `read_json` as compact JSON."""
    chunks, stack = [], [("", value)]
    while stack:
        match stack.pop():
            case (closing_bracket,):
                chunks.append(closing_bracket)
            case (prefix, dict() as members):
                chunks.append(prefix + "{")
                stack += [
                    ("}",),
                    *_comma_separate_reversed(
                        (f"{_quoted(k)}:", v) for k, v in members.items()
                    ),
                ]
            case (prefix, list() as items):
                chunks.append(prefix + "[")
                stack += [
                    ("]",),
                    *_comma_separate_reversed(("", item) for item in items),
                ]
            case (prefix, RawNumber() as number):
                chunks.append(prefix + number.spelling)
            case (prefix, scalar):
                chunks.append(prefix + _quoted(scalar))
    return "".join(chunks)


def _comma_separate_reversed(entries) -> list[tuple[str, object]]:
    """Prefix every entry but the first with a comma and return them in reverse order."""
    return [
        ("," * (i > 0) + prefix, value) for i, (prefix, value) in enumerate(entries)
    ][::-1]


def _parse_int(spelling: str) -> int | float:
    return (
        int(spelling)
        if len(spelling) < 20 and spelling != "-0"
        else RawNumber(spelling)
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_iteratively(text: str, decoder: json.JSONDecoder) -> object:
    """Parse objects and arrays with an explicit stack, delegating scalars to `decoder`."""
    pos, root = 0, []
    stack: list[dict | list] = [root]

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _SPACE.match(text, pos).end()
        if matched := text.startswith(token, pos):
            pos = _SPACE.match(text, pos + len(token)).end()
        return matched

    def parse_scalar() -> object:
        nonlocal pos
        value, pos = decoder.raw_decode(text, pos)
        return value

    while True:
        parent = stack[-1]
        if type(parent) is dict:
            key = parse_scalar() if text.startswith('"', pos) else None
            if key is None or not consume(":"):
                raise ValueError(f"no key at {pos}")
        value = {} if consume("{") else [] if consume("[") else parse_scalar()
        if type(parent) is dict:
            parent[key] = value
        else:
            parent.append(value)
        if type(value) in _CLOSING and not consume(_CLOSING[type(value)]):
            stack.append(value)
            continue
        while len(stack) > 1 and consume(_CLOSING[type(stack[-1])]):
            stack.pop()
        if len(stack) == 1 and _SPACE.fullmatch(text, pos):
            return root[0]
        if len(stack) == 1 or not consume(","):
            raise ValueError(f"unexpected text at {pos}")
