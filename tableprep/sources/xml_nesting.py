"""The child elements of XML records, as nested columns.

No task knows the shape of a whole dump. Each therefore writes a record's content as JSON in a
general form, with a list for every child's name, beside a note of the paths in it. Only a *plain*
child, which is the one of its name and holds nothing but text, is written as that text. The notes
are then merged, and the JSON is read in the simplest type that fits all records:

- An element that never has attributes or children is a text, exactly as written.
- Any other is a struct of ``_<attribute>``, its children by name, and its own text as ``_VALUE``.
- Whatever occurs twice in one element is an array, in document order. What is absent is null.

White space between elements is layout and is not kept, nor is the order of differently named
children. Elements below a depth of 12 stay JSON text.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from xml.parsers import expat

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tableprep.functions.columns import make_unique_name

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marks in JSON keys and in paths. None of them can occur in an XML name.
_ATTRIBUTE, _TEXT, _BLANK_TEXT, _REPEATED, _PLAIN = "@#~*="
_WHITE_SPACE = " \t\r\n"
_MAX_DEPTH = 12


def record_pages(
    content: Iterable[bytes], encoding: str | None, row_tag: str
) -> Iterator[list[dict]]:
    """The ``attributes``, ``children`` and ``shape`` of each record, in a list for each page.

    A record inside another is a record of its own, and no child.
    """
    parser = expat.ParserCreate(encoding)
    pieces = []
    finished = []
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = _make_tag_handlers(
        row_tag, pieces, finished
    )
    parser.CharacterDataHandler = pieces.append
    for page in content:
        parser.Parse(page, False)
        yield finished.copy()
        finished.clear()
    parser.Parse(b"", True)
    yield finished


def infer_child_columns(records: DataFrame) -> list[tuple[str, Column]]:
    """A name and a column for each kind of child that any of the written ``records`` has."""
    shapes = records.select("shape").distinct()
    root = _Shape()
    for (path,) in shapes.select(F.explode(F.split("shape", " "))).distinct().collect():
        root.add(path.split("/")[1:])
    if not root.parts:
        return []
    parsed = F.from_json(
        "children", root.general_type(keyed=True), {"mode": "FAILFAST"}
    )
    return root.columns(parsed.cast(root.general_type(keyed=False)))


def _make_tag_handlers(
    row_tag: str, pieces: list[str], finished: list[dict]
) -> tuple[Callable, Callable]:
    """Handlers of start and end tags, which use up ``pieces`` of text and add to ``finished``.

    An element without attributes is ``waiting`` until the next tag shows whether it is plain. Most
    are, and then cost one entry in their parent.
    """
    as_json = json.JSONEncoder(ensure_ascii=False, check_circular=False).encode
    # The innermost open element of a record: its content, its path, and its record's paths.
    content, path, paths = None, "", set()
    enclosing, record_attributes = [], []
    waiting, is_leaf = None, False

    def add(key: str, value: dict | str) -> None:
        if _PLAIN + key in content:
            content[key] = [{_TEXT: [content.pop(_PLAIN + key)]}]
            paths.add(f"{path}/{key}/{_TEXT}")
        if key in content:
            content[key].append(value)
            paths.add(f"{path}/{key}/{_REPEATED}")
        else:
            content[key] = [value]

    def enter(name: str, inner: dict) -> None:
        nonlocal content, path, waiting, is_leaf
        add(name, inner)
        enclosing.append((content, path, paths))
        content, path, waiting, is_leaf = inner, f"{path}/{name}", None, True

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal content, path, paths, waiting, is_leaf
        if waiting:
            enter(waiting, {})
        if pieces:
            text = "".join(pieces)
            pieces.clear()
            if text.strip(_WHITE_SPACE) and content is not None:
                add(_TEXT, text)
        is_leaf = False
        if name == row_tag:
            enclosing.append((content, path, paths))
            record_attributes.append(attributes)
            content, path, paths = {}, "", set()
        elif content is not None:
            if attributes:
                enter(
                    name, {_ATTRIBUTE + key: value for key, value in attributes.items()}
                )
            else:
                waiting = name

    def end(name: str) -> None:
        nonlocal content, path, paths, waiting, is_leaf
        text = "".join(pieces)
        pieces.clear()
        is_worded = text.strip(_WHITE_SPACE)
        if waiting:
            key = _PLAIN + name
            if is_worded and not (
                name in content or key in content or len(enclosing) > _MAX_DEPTH
            ):
                content[key], waiting = text, None
                return
            enter(name, {})
        elif content is None:
            return
        if is_worded:
            add(_TEXT, text)
        if content:
            paths.add(f"{path}/" + f" {path}/".join(content))
        if is_leaf and text and not is_worded:
            content[_TEXT] = [text]
            paths.add(f"{path}/{_BLANK_TEXT}")
        if name == row_tag:
            record = {"attributes": record_attributes.pop()}
            if content:
                record["children"], record["shape"] = as_json(content), " ".join(
                    sorted(paths)
                )
            finished.append(record)
        content, path, paths = enclosing.pop()
        is_leaf = False

    return start, end


@dataclass
class _Shape:
    """All that has been seen at one path."""

    depth: int = 0
    repeats: bool = False
    has_blank_text: bool = False
    is_ever_plain: bool = False
    parts: dict[str, "_Shape"] = field(default_factory=dict)

    def add(self, path: list[str]) -> None:
        if path == [_REPEATED]:
            self.repeats = True
        elif path == [_BLANK_TEXT]:
            self.has_blank_text = True
        elif path and path[0][0] == _PLAIN:
            self.add([path[0][1:], _TEXT])
            self.parts[path[0][1:]].is_ever_plain = True
        elif path and self.depth <= _MAX_DEPTH:
            self.parts.setdefault(path[0], _Shape(self.depth + 1)).add(path[1:])

    def general_type(self, keyed: bool) -> DataType:
        """The type of the JSON. Keys may differ only in case, so fields can be numbered."""
        if self.depth > _MAX_DEPTH:
            return StringType()
        general = StructType()
        for number, (key, part) in enumerate(self._fields()):
            inner = StringType() if key == _TEXT else part.general_type(keyed)
            name = key if keyed else str(number)
            general.add(name, _field_type(key, inner))
            if part.is_ever_plain:
                general.add(_PLAIN + name, StringType())
        return general

    def columns(self, element: Column) -> list[tuple[str, Column]]:
        found = []
        for number, (key, part) in enumerate(self._fields()):
            value = element[str(number)]
            plain = element[f"{_PLAIN}{number}"] if part.is_ever_plain else None
            if key[0] == _ATTRIBUTE:
                name = f"_{key[1:]}"
            elif key == _TEXT:
                name = "_VALUE"
                value = value if part.repeats else F.get(value, 0)
            else:
                name, value = key, part.gathered(value, plain)
            found.append((make_unique_name(name, [taken for taken, _ in found]), value))
        return found

    def gathered(self, listed: Column, plain: Column | None) -> Column:
        """The children at this path of one parent, which has them ``listed`` or one ``plain``."""
        if plain is not None:
            if self._is_text() and not self.repeats:
                return F.coalesce(plain, self.gathered(listed, None))
            listed = F.when(plain.isNull(), listed).otherwise(
                F.array(self._holding(plain))
            )
        if self.repeats:
            return F.transform(listed, self.simplified)
        return self.simplified(F.get(listed, 0))

    def simplified(self, element: Column) -> Column:
        if self.depth > _MAX_DEPTH:
            return element
        columns = self.columns(element)
        if self._is_text():
            return F.when(element.isNotNull(), F.coalesce(columns[0][1], F.lit("")))
        return F.when(
            element.isNotNull(), F.struct(*[value.alias(n) for n, value in columns])
        )

    def _is_text(self) -> bool:
        return [(key, part.repeats) for key, part in self._fields()] == [(_TEXT, False)]

    def _holding(self, text: Column) -> Column:
        """An element in the general form that has nothing but ``text``."""
        keys = self.general_type(keyed=True).names
        values = (F.array(text) if key == _TEXT else F.lit(None) for key in keys)
        return F.struct(*values).cast(self.general_type(keyed=False))

    def _fields(self) -> list[tuple[str, "_Shape"]]:
        parts = dict(self.parts)
        is_leaf = all(key[0] == _ATTRIBUTE for key in parts)
        if not parts or (is_leaf and self.has_blank_text):
            parts[_TEXT] = _Shape()
        return sorted(parts.items(), key=lambda item: item[0])


def _field_type(key: str, inner: DataType) -> DataType:
    return StringType() if key[0] == _ATTRIBUTE else ArrayType(inner)
