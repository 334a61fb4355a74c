"""Notices that differ in a version or a condition get their own licence or none."""

import random
import re
from collections import Counter

import pytest

from cofollow.llm import licenses

NAMED = {
    "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0", "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY 3.0": None, "Licensed under the Apache License, Version 1.1": "Apache-1.1",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0", "Licensed under the Apache License, Version 3.0": None,
    "The contents of this file are subject to the Mozilla Public License Version 1.1": "MPL-1.1",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1": None,
    "This work is licensed under the GNU Lesser General Public License, version 2": "LGPL-2.0",
    "This work is licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
    "MIT License": "MIT", "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: Zlib": None,
    "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later", "Released under the terms of the MIT license": "MIT",
    "Released under the BSD 2-Clause License": "BSD-2-Clause", "Released under the BSD 3-Clause License": "BSD-3-Clause",
}


@pytest.fixture(scope="module")
def notices():
    return licenses.Notices(licenses.TEMPLATES + licenses.full_texts(), licenses.SIMILARITY)


@pytest.mark.parametrize("text", NAMED)
def test_each_notice_has_its_own_name(notices, text):
    for whole in (text, f"All rights reserved. {text}. Please read it."):
        found = notices.find([notices.numbered(re.findall(r"[^\W_]+", whole.lower()))])
        assert [notices.names[t] for _, _, t, _ in found] == [NAMED[text]] * (NAMED[text] is not None), whole


def test_some_window_is_found_exactly_if_one_is_similar():
    words, r = ["red", "green", "blue", "gray"], random.Random(4)
    for _ in range(300):
        template, text = ([r.choice(words) for _ in range(n)] for n in (r.randrange(3, 9), r.randrange(2, 25)))
        pairs = lambda w: Counter(zip(w, w[1:]))
        dice = lambda a, b: 2 * (pairs(a) & pairs(b)).total() / (len(a) + len(b) - 2)
        best = max(dice(template, text[i:j]) for i in range(len(text)) for j in range(i + 2, len(text) + 1))
        notices = licenses.Notices([("x", " ".join(template))], 0.8)
        found = notices.find([notices.numbered(text)])
        assert bool(found) == (best >= 0.8) and all(0.8 <= d <= best + 1e-9 for *_, d in found)
