"""Test JSON parsing and serialisation with arbitrary nesting depth and numeric literals."""

import json
from random import Random

import pytest

from forecourt.functions.json_text import read_json, write_json

NESTING_DEPTH = 30_000


def test_round_trip_preserves_number_formatting():
    text = f'{{"a":[1e999,1.50,-0,{"7" * 5000}],"é\\"":{{"b":null,"c":true,"d":[],"e":{{}}}}}}'
    assert write_json(read_json(text)) == text


def test_parsing_does_not_depend_on_nesting_depth():
    rng = Random(1)
    valid_json = ' { "a" : [ 1 , { } , [ ] , "]" ] , "b" : { "c" : null } } '
    # Deliberately corrupt the JSON by replacing or deleting one character.
    replacements = ["", ",", "1", "]"]
    corrupted = [
        valid_json[:i] + rng.choice(replacements) + valid_json[i + 1 :]
        for i in range(1, 58, 2)
    ]
    for inner in [valid_json, "NaN", "{1:2}", *corrupted]:
        nested = '{"k":' * NESTING_DEPTH + inner + "}" * NESTING_DEPTH
        try:
            expected = json.dumps(read_json(inner), separators=(",", ":"))
        except ValueError:
            with pytest.raises(ValueError):
                read_json(nested)
        else:
            assert (
                write_json(read_json(nested))
                == '{"k":' * NESTING_DEPTH + expected + "}" * NESTING_DEPTH
            )
