"""License notices and texts as they are commonly written."""

from __future__ import annotations

import pytest

from sensorflow.llm import licenses

COMPILED = licenses.compiled(licenses.TEMPLATES)
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


@pytest.mark.parametrize(("text", "label"), [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by-4.0"),
    ("available under the Creative Commons Attribution-ShareAlike License 3.0", "cc-by-sa-3.0"),
    ("under CC BY-SA 4.0", "cc-by-sa-4.0"),
    ("under a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 Generic License", "cc-by-nc-nd-2.5"),
    ("under the terms of the GNU General Public License version 2 as published", "gpl-2.0"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License", "gpl-2.0"),
    ("released under the GPLv3", "gpl-3.0"),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1", "lgpl-2.1"),
    ("subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    (MIT, "mit-text"),
    (MIT.replace("WITHOUT WARRANTY", "WITH WARRANTY"), None),
])
def test_labels(text, label):
    assert {s[0] for s in licenses.scan(f"Some words. {text} More words.", COMPILED)[1]} == ({label} if label else set())
