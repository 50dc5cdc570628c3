"""Compile a small template language for chat turns into Python closures.

A template says how one turn of a conversation is written. It is text with

* ``{{ expression }}``: a value;
* ``{% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}``;
* ``{% generation %} ... {% endgeneration %}``: what the model is to learn.

Expressions have strings, whole numbers, names, ``~`` (join as text), ``==``, ``!=``,
``not``, ``and``, ``or``, brackets and filters (``role | upper``). There is nothing
else, so a template can't reach files, attributes or calls. Names are the turn's
fields, and constants given to ``Template``.

The source is parsed into a tree, whatever is constant in it is worked out once,
and each node that is left becomes a closure.

Bracketed words in the template's own text, such as ``</s>`` or ``[INST]``, are its
control strings. Where a value holds one, a backslash is put behind its first sign
(and one more where there are some already), so a reader never takes it for a mark.
``restore`` takes that backslash away again. Marks must stand whole in the template:
one that is put together from text and a value isn't known as such.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

Fields = dict[str, object]
Node = tuple  # ("text", str), ("value", expression), ("if", [(condition, body)]) or ("generation", body)
Value = Callable[[Fields], object]

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[|~()]))""")
CONTROL = re.compile(r"<[^<>\[\]\\\s]+>|\[[^<>\[\]\\\s]+\]")
FILTERS: dict[str, Callable[[object], str]] = {
    "trim": lambda x: text_of(x).strip(),
    "upper": lambda x: text_of(x).upper(),
    "lower": lambda x: text_of(x).lower(),
    "capitalize": lambda x: text_of(x).capitalize(),
}


class TemplateError(ValueError):
    pass


def text_of(value: object) -> str:
    return "" if value is None else str(value)


class Parser:
    """Reads one expression. Constant parts come out as ("constant", value)."""

    def __init__(self, source: str, constants: Fields):
        self.source, self.constants, self.tokens, at = source, constants, [], 0
        while source[at:].strip():
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:].strip()!r} in {source.strip()!r}")
            self.tokens.append(found)
            at = found.end()

    def ahead(self) -> str:
        return self.tokens[0][0].strip() if self.tokens else ""

    def take(self, *wanted: str) -> str:
        """The next token if it is one of these, else nothing."""
        return self.tokens.pop(0)[0].strip() if self.ahead() in wanted and self.tokens else ""

    def whole(self) -> tuple:
        found = self.either()
        if self.tokens:
            raise TemplateError(f"{self.ahead()!r} is unexpected in {self.source.strip()!r}")
        return found

    def either(self) -> tuple:
        left = self.both()
        while self.take("or"):
            left = fold("or", left, self.both())
        return left

    def both(self) -> tuple:
        left = self.negated()
        while self.take("and"):
            left = fold("and", left, self.negated())
        return left

    def negated(self) -> tuple:
        return fold("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        left = self.joined()
        while sign := self.take("==", "!="):
            left = fold(sign, left, self.joined())
        return left

    def joined(self) -> tuple:
        left = self.filtered()
        while self.take("~"):
            left = fold("~", left, self.filtered())
        return left

    def filtered(self) -> tuple:
        left = self.single()
        while self.take("|"):
            name = self.ahead()
            if name not in FILTERS:
                raise TemplateError(f"there is no filter {name!r}")
            self.take(name)
            left = fold(f"|{name}", left)
        return left

    def single(self) -> tuple:
        if self.take("("):
            inner = self.either()
            if not self.take(")"):
                raise TemplateError(f"a bracket isn't closed in {self.source.strip()!r}")
            return inner
        if not self.tokens:
            raise TemplateError(f"{self.source.strip()!r} ends too soon")
        string, number, name, sign = self.tokens.pop(0).groups()
        if sign or name in ("and", "or", "not"):
            raise TemplateError(f"{sign or name!r} is unexpected in {self.source.strip()!r}")
        if name:
            return ("constant", self.constants[name]) if name in self.constants else ("name", name)
        return "constant", string[1:-1] if string else int(number)


OPERATORS: dict[str, Callable[..., object]] = {
    "or": lambda a, b: a or b,
    "and": lambda a, b: a and b,
    "not": lambda a: not a,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "~": lambda a, b: text_of(a) + text_of(b),
    **{f"|{name}": work for name, work in FILTERS.items()},
}


def fold(operator: str, *parts: tuple) -> tuple:
    """An operation as a node, or its result if all parts are constant."""
    if all(kind == "constant" for kind, *_ in parts):
        return "constant", OPERATORS[operator](*(value for _, value in parts))
    return "operation", operator, parts


def merged(nodes: list[Node]) -> list[Node]:
    """The same nodes with neighbouring texts as one."""
    out: list[Node] = []
    for kind, content in nodes:
        if kind == "text" and out and out[-1][0] == "text":
            content = out.pop()[1] + content
        out.append((kind, content))
    return out


def parse(source: str, constants: Fields) -> list[Node]:
    """The syntax tree of a template, without branches that are never taken."""
    pieces, at = [], 0
    for tag in TAG.finditer(source):
        pieces += [("text", source[at : tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    pieces.append(("text", source[at:]))

    def body(*ends: str) -> tuple[list[Node], str]:
        """Nodes up to one of these tags, and that tag."""
        nodes: list[Node] = []
        while pieces:
            kind, content = pieces.pop(0)
            if kind == "text":
                nodes += [("text", content)] * bool(content)
            elif kind == "value":
                value = Parser(content, constants).whole()
                nodes.append(("text", text_of(value[1])) if value[0] == "constant" else ("value", value))
            elif content.split(" ")[0] in ends:
                return merged(nodes), content
            elif content == "generation":
                nodes.append(("generation", body("endgeneration")[0]))
            elif content.startswith("if "):
                nodes += branches(content)
            else:
                raise TemplateError(f"{content!r} is unexpected")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return merged(nodes), ""

    def branches(tag: str) -> list[Node]:
        found = []
        while tag != "endif":
            condition = ("constant", True) if tag == "else" else Parser(tag.removeprefix("el").removeprefix("if "), constants).whole()
            last = tag == "else"
            nodes, tag = body(*(["endif"] if last else ["elif", "else", "endif"]))
            if condition[0] != "constant" or condition[1]:
                found.append((condition, nodes))
            if condition[0] == "constant" and condition[1]:  # nothing after it can be taken
                while tag != "endif":
                    _, tag = body("elif", "else", "endif")
        return found[0][1] if found and found[0][0][0] == "constant" else [("if", found)] * bool(found)

    return body()[0]


def evaluate(expression: tuple) -> Value:
    """The closure of an expression."""
    kind, first, *rest = expression
    if kind == "constant":
        return lambda fields: first
    if kind == "name":
        return lambda fields: fields.get(first)
    parts = [evaluate(p) for p in rest[0]]
    if first in ("and", "or"):  # the right side counts only if the left one doesn't decide
        left, right = parts
        return (lambda fields: left(fields) and right(fields)) if first == "and" else (lambda fields: left(fields) or right(fields))
    work = OPERATORS[first]
    return lambda fields: work(*(p(fields) for p in parts))


@dataclass
class Written:
    """Text written so far, and which parts of it the model is to learn."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


Writer = Callable[[Fields, Written], None]


def writer(nodes: list[Node], escape: Callable[[str], str]) -> Writer:
    """The closure that writes these nodes one after the other."""

    def one(kind: str, content) -> Writer:
        if kind == "text":
            return lambda fields, out: out.add(content)
        if kind == "value":
            value = evaluate(content)
            return lambda fields, out: out.add(escape(text_of(value(fields))))
        if kind == "generation":
            inner = writer(content, escape)

            def learned(fields: Fields, out: Written) -> None:
                start = out.size
                inner(fields, out)
                out.generated.append((start, out.size))

            return learned
        cases = [(evaluate(condition), writer(body, escape)) for condition, body in content]

        def chosen(fields: Fields, out: Written) -> None:
            for holds, write in cases:
                if holds(fields):
                    write(fields, out)
                    return

        return chosen

    steps = [one(*node) for node in nodes]

    def write(fields: Fields, out: Written) -> None:
        for step in steps:
            step(fields, out)

    return write


def own_text(nodes: list[Node]) -> list[str]:
    """All text that is the template's own."""
    inner = {"text": lambda x: [x], "value": lambda x: [], "generation": own_text, "if": lambda x: [t for _, body in x for t in own_text(body)]}
    return [t for kind, content in nodes for t in inner[kind](content)]


class Template:
    """A compiled template: ``write`` appends a turn, ``restore`` reads a value back."""

    def __init__(self, source: str, **constants: object):
        nodes = parse(source, constants)
        marks = sorted({m for text in own_text(nodes) for m in CONTROL.findall(text)})
        rests = "|".join(re.escape(m[1:]) for m in marks) or "(?!)"
        self._mark, self._escaped = re.compile(rf"([<\[])(\\*)({rests})"), re.compile(rf"([<\[])\\(\\*)({rests})")
        self.write = writer(nodes, self.escape)

    def escape(self, text: str) -> str:
        return self._mark.sub(r"\1\\\2\3", text)

    def restore(self, text: str) -> str:
        """The value that was written as this text."""
        return self._escaped.sub(r"\1\2\3", text)
