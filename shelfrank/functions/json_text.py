"""SQL expression builders for strict parsing of untrusted JSON with Spark's built-in parser.

`from_json` alone is too permissive in two ways. It coerces `true`, `1.5` or `[1]` into a string column
just as it reads `"true"`, and it ignores trailing content after the first value. This module handles both:

* Every string literal is first *tagged* with a prefix letter that starts no other JSON token, so a
  parsed value was a string if and only if it starts with the tag.
* The text is parsed inside an envelope, followed by an untagged sentinel that the input cannot forge. If the
  sentinel is not the second parsed item, the text was not exactly one value.
"""

TAG, NUMBER_TAG = "s", "d"

_STRING_BODY = r'((?:[^"\\]++|\\.)*+)'
_INTEGER_VALUE = r"(:\s*+)(-?(?:0|[1-9]\d*+))(?=\s*[,}])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,}\]])"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'broken')"
)


def extract_flat_fields(text: str, *names: str) -> str:
    """Extract fields from a flat object without escapes. This regex fast path is much cheaper than the parser.

    The expression returns the named fields' string or integer values, delimited by double quotes, with an empty
    value for each missing field. Any other text is returned unchanged.
    """
    space = " *+"
    characters = r'[^"\\\x00-\x1f]*+'
    integer = r"-?(?:0|[1-9]\d*+)"
    # Use one capture group for both value types, so that a duplicate key keeps only its last value.
    value = f'"?+((?<="){characters}(?=")|(?<!"){integer}(?!"))"?+'
    selected_fields = [f'"{name}"{space}:{space}{value}' for name in names]
    other_field = (
        f'"{characters}"{space}:{space}(?:"{characters}"|{integer}|true|false|null)'
    )
    members = f'(?:{space}(?:{"|".join(selected_fields)}|{other_field}){space}(?:,(?={space}")|(?=}})))++'
    replacement = '"'.join(f"${group}" for group in range(1, len(names) + 1))
    return rf"regexp_replace({text}, r'\A\{{{members}}}\z', '{replacement}')"


def tag_strings(text: str, integers: bool = False) -> str:
    """Tag the string literals in `text`. With `integers`, also convert integer fields losslessly to tagged strings."""
    string_pattern = f'(?s)"{_STRING_BODY}"?'
    if integers:
        return f"""regexp_replace({text}, r'{string_pattern}|{_INTEGER_VALUE}', '$2"{TAG}$1$3"')"""
    return f"""regexp_replace({text}, r'{string_pattern}', '"{TAG}$1"')"""


def tag_numbers(text: str) -> str:
    """Convert each number in tagged `text` to a string prefixed with `NUMBER_TAG`, so the parser keeps its digits."""
    skip_pattern = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+'
    return rf"""regexp_replace({text}, r'(?s)\G({skip_pattern})({_NUMBER})', '$1"{NUMBER_TAG}$2"')"""


def remove_tags(text: str) -> str:
    """Convert JSON text with tagged strings and numbers back to plain JSON."""
    return f"""regexp_replace({text}, r'(?s)("){TAG}{_STRING_BODY}"|"{NUMBER_TAG}([^"]*+)"', '$1$2$1$3')"""


def _fields(names: tuple[str, ...]) -> str:
    return ", ".join(f"{TAG}{name}: string" for name in names)


def _parse_with_envelope(text: str, item_type: str, sentinel: str) -> str:
    envelope = f"""concat('{{"items":[', {text}, ',{sentinel}]}}')"""
    return f"from_json({envelope}, 'items array<{item_type}>, broken string', {_STRICT_JSON_OPTIONS})"


def parse_object(text: str, *names: str) -> str:
    """Parse tagged `text` as a JSON object. Read the result with `get_parsed_object`."""
    return _parse_with_envelope(
        text, f"struct<{_fields(names)}, last: boolean>", '{"last":true}'
    )


def get_parsed_object(parsed: str) -> str:
    """Return the struct of requested fields, or null unless the text was exactly one well-formed object."""
    is_valid = f"{parsed}.broken IS NULL AND size({parsed}.items) = 2 AND get({parsed}.items, 1).last"
    return f"IF({is_valid}, get({parsed}.items, 0), NULL)"


def parse_array(text: str) -> str:
    """Parse tagged `text` as a JSON array. Read the result with `get_parsed_elements`."""
    return _parse_with_envelope(text, "array<string>", '["last"]')


def get_parsed_elements(parsed: str) -> str:
    """Return the elements as tagged text, or null unless the text was exactly one well-formed array."""
    has_sentinel = f"get({parsed}.items, 1) = array('last')"
    is_valid = (
        f"{parsed}.broken IS NULL AND size({parsed}.items) = 2 AND {has_sentinel}"
    )
    return f"IF({is_valid}, get({parsed}.items, 0), NULL)"


def parse_element_fields(element: str, *names: str) -> str:
    """Parse one element from `get_parsed_elements` into a struct of the named fields, or null if it is not an object."""
    return f"from_json(IF(startswith({element}, '{{'), {element}, NULL), 'struct<{_fields(names)}>')"


def get_string_field(struct_expr: str, name: str) -> str:
    """Return the field's value if it is a string, otherwise null."""
    value = f"{struct_expr}.{TAG}{name}"
    return f"IF(startswith({value}, '{TAG}'), substr({value}, 2), NULL)"


def get_number_field(struct_expr: str, name: str) -> str:
    """Return the field's value if it is a number, otherwise null. The text must have been through `tag_numbers`."""
    value = f"{struct_expr}.{TAG}{name}"
    return f"IF(startswith({value}, '{NUMBER_TAG}'), double(substr({value}, 2)), NULL)"
