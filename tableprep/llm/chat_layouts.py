"""Normalize chat records from different JSON layouts into canonical turns.

A record's schema fingerprint hashes its set of nested field paths, such as ``messages[].role``,
along with which paths hold scalars rather than lists or objects. Records from the same dataset
share a fingerprint, so a layout is selected once per fingerprint.
:func:`count_records_by_fingerprint` shows which schemas occur and which have no matching layout.
Layouts are declarative, so supporting a new dataset requires no new parsing code.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col
from tableprep.llm.frames import apply_text_udf, unwrap_row, wrap_row

_CANONICAL_SCHEMA = (
    "struct<schema_fingerprint: string, layout: string, unmapped: array<string>, "
    "turns: array<struct<role: string, text: string>>>"
)
_FINGERPRINT_CACHE_SIZE = 10_000
_SCALAR_MARKER = "="

Turn = dict[str, str]


@dataclass(frozen=True)
class SingleTurnSpec:
    """Spec for one fixed-role turn, built by joining the texts at ``paths`` with blank lines.

    The first path is required unless the turn is ``optional``. Empty optional turns are omitted.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required(self) -> set[str]:
        return set() if self.optional else {self.paths[0]}

    def reads(self, path: str) -> bool:
        return path.removesuffix("[]") in self.paths

    def turns(self, record: object) -> Iterator[Turn]:
        text = "\n\n".join(
            filter(None, (_get_text_at_path(record, path) for path in self.paths))
        )
        if text or not self.optional:
            yield {"role": self.role, "text": text}


@dataclass(frozen=True)
class TurnListSpec:
    """Spec for one turn per item at ``items``, with speaker names mapped through ``roles``.

    All values at the ``texts`` paths are concatenated, so plain and multipart messages can be
    mixed. Values at the ``calls`` paths, such as tool calls, are appended as one JSON line each.
    """

    items: str
    role: str
    texts: tuple[str, ...]
    roles: Mapping[str, str] = field(default_factory=dict)
    calls: tuple[str, ...] = ()

    def required(self) -> set[str]:
        return {f"{self.items}.{self.role}", f"{self.items}.{self.texts[0]}"}

    def reads(self, path: str) -> bool:
        subpath = path.removeprefix(f"{self.items}.")
        is_call = any(
            f"{subpath}.".startswith((f"{call}.", f"{call}[")) for call in self.calls
        )
        return subpath != path and (
            is_call or subpath.removesuffix("[]") in (self.role, *self.texts)
        )

    def turns(self, record: object) -> Iterator[Turn]:
        for item in _get_values_at_path(record, self.items):
            role = _get_text_at_path(item, self.role)
            text = "".join(_get_text_at_path(item, path) for path in self.texts)
            calls = [
                json.dumps(call)
                for call_path in self.calls
                for call in _get_values_at_path(item, call_path)
                if call
            ]
            full_text = "\n".join(filter(None, [text, *calls]))
            yield {"role": self.roles.get(role, role), "text": full_text}


@dataclass(frozen=True)
class ChatLayout:
    """A mapping from record fields to turns. It matches if all paths its parts require exist."""

    name: str
    parts: tuple[SingleTurnSpec | TurnListSpec, ...]

    def required(self) -> set[str]:
        return set().union(*[part.required() for part in self.parts])


def _build_messages_spec(items_path: str) -> TurnListSpec:
    call_paths = ("tool_calls[]", "function_call")
    return TurnListSpec(
        items_path, "role", ("content", "content[].text"), calls=call_paths
    )


_SYSTEM_TURN_SPEC = SingleTurnSpec("system", ("system",), optional=True)
_PROMPT = SingleTurnSpec("user", ("prompt",))
_COMPLETION = SingleTurnSpec("assistant", ("completion",))
_SPEAKER_TO_ROLE = {"human": "user", "gpt": "assistant", "model": "assistant"}
# Common layouts of published instruction and chat datasets.
LAYOUTS = (
    ChatLayout("messages", (_SYSTEM_TURN_SPEC, _build_messages_spec("messages[]"))),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN_SPEC,
            TurnListSpec("conversations[]", "from", ("value",), _SPEAKER_TO_ROLE),
        ),
    ),
    ChatLayout(
        "parts",
        (
            _SYSTEM_TURN_SPEC,
            TurnListSpec("contents[]", "role", ("parts[].text",), _SPEAKER_TO_ROLE),
        ),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN_SPEC,
            SingleTurnSpec("user", ("instruction", "input")),
            SingleTurnSpec("assistant", ("output",)),
        ),
    ),
    ChatLayout("prompt", (_SYSTEM_TURN_SPEC, _PROMPT, _COMPLETION)),
    ChatLayout(
        "prompt messages",
        (_SYSTEM_TURN_SPEC, _build_messages_spec("prompt[]"), _COMPLETION),
    ),
    ChatLayout(
        "completion messages",
        (_SYSTEM_TURN_SPEC, _PROMPT, _build_messages_spec("completion[]")),
    ),
    ChatLayout(
        "message lists",
        (
            _SYSTEM_TURN_SPEC,
            _build_messages_spec("prompt[]"),
            _build_messages_spec("completion[]"),
        ),
    ),
    ChatLayout(
        "question",
        (
            _SYSTEM_TURN_SPEC,
            SingleTurnSpec("user", ("question",)),
            SingleTurnSpec("assistant", ("answer",)),
        ),
    ),
)


def extract_canonical_turns(
    df: DataFrame, record_col: str = "record", layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add ``schema_fingerprint``, ``layout`` and ``turns`` for each JSON string or nested record.

    The matching layout with the most required paths is selected, with ties broken by list order.
    Null or missing roles and texts become empty strings, and lists of texts are concatenated.
    ``unmapped`` lists the scalar paths the layout does not read, so no content is silently lost.
    All rows are kept: ``layout`` and ``turns`` are null if no layout matches, and the fingerprint
    is also null if the record is null or invalid JSON.
    """
    layout_cache: dict[str, tuple[ChatLayout | None, list[str]]] = {}

    def parse_record(text: str) -> dict:
        try:
            parsed = json.loads(text)
            paths = set(_iter_field_paths(parsed))
        except (ValueError, RecursionError):
            return {}
        fingerprint = _compute_schema_fingerprint(paths)
        if fingerprint not in layout_cache:
            if len(layout_cache) >= _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            layout_cache[fingerprint] = _select_layout(layouts, paths)
        layout, unmapped = layout_cache[fingerprint]
        schema_info = {"schema_fingerprint": fingerprint, "unmapped": unmapped}
        if not layout:
            return schema_info
        turns = [turn for part in layout.parts for turn in part.turns(parsed)]
        return {**schema_info, "layout": layout.name, "turns": turns}

    source = col(record_col)
    if df.schema[record_col].dataType.typeName() in ("struct", "map"):
        source = F.to_json(source, {"ignoreNullFields": "false"})
    parsed_df = wrap_row(df, json=source).withColumn(
        "new", apply_text_udf(parse_record, "json", _CANONICAL_SCHEMA)
    )
    return unwrap_row(
        parsed_df,
        **{name: F.col("new")[name] for name in parsed_df.select("new.*").columns},
    )


def count_records_by_fingerprint(canonical_df: DataFrame) -> DataFrame:
    """Count ``records`` per schema fingerprint, along with its layout and unmapped paths."""
    grouped = canonical_df.groupBy("schema_fingerprint", "layout", "unmapped")
    return grouped.agg(F.count("*").alias("records"))


def _select_layout(
    layouts: Sequence[ChatLayout], paths: set[str]
) -> tuple[ChatLayout | None, list[str]]:
    """Return the best matching layout for ``paths`` and the scalar paths it leaves unmapped."""
    matching_layouts = [layout for layout in layouts if layout.required() <= paths]
    best = max(
        matching_layouts, key=lambda layout: len(layout.required()), default=None
    )
    scalar_paths = (
        path[:-1] for path in sorted(paths) if path.endswith(_SCALAR_MARKER)
    )
    unmapped = (
        p
        for p in scalar_paths
        if not (best and any(part.reads(p) for part in best.parts))
    )
    return best, [path.encode(errors="replace").decode() for path in unmapped]


def _iter_field_paths(value: object, path: str = "") -> Iterator[str]:
    """Recursively yield the path of every field. All items in a list share one path."""
    if isinstance(value, dict):
        for name, child in value.items():
            child_path = f"{path}.{name}" if path else name
            yield child_path
            yield from _iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")
    else:
        yield path + _SCALAR_MARKER


def _compute_schema_fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b(
        json.dumps(sorted(paths)).encode(), digest_size=8
    ).hexdigest()


def _get_values_at_path(record: object, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _get_text_at_path(record: object, path: str) -> str:
    """Concatenate the strings and numbers at ``path``.

    Unpaired surrogates, which JSON allows, are replaced with ``?``.
    """
    values = _get_values_at_path(record, path) + _get_values_at_path(
        record, f"{path}[]"
    )
    text = "".join(
        str(value) for value in values if isinstance(value, str | int | float)
    )
    return text.encode(errors="replace").decode()
