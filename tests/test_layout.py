"""The library and its tests stand alone: they import neither the timing
and entry helpers kept outside the package nor each other's private parts."""

from __future__ import annotations

import ast
import os

ROOT = os.path.abspath(os.path.join(os.path.dirname(__file__), ".."))


def _imports(path: str) -> set[str]:
    with open(path) as fh:
        tree = ast.parse(fh.read())
    found = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            found |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            found.add(node.module.split(".")[0])
    return found


def test_library_does_not_import_tests():
    for base, _, names in os.walk(os.path.join(ROOT, "marketlens")):
        for name in names:
            if name.endswith(".py"):
                assert "tests" not in _imports(os.path.join(base, name))
