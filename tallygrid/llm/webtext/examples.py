"""Synthetic labelled pages used to train the default decision tree.

Pages combine common header, body and footer templates with placeholder text of varying length.
``{main:3-9}`` expands to 3 to 9 words of main text and ``{other:3-9}`` to 3 to 9 words of
boilerplate; these words also label the blocks. ``[name]`` expands to one to three randomly chosen
fragments of that name.
"""

import random
import re
from collections.abc import Iterator
from itertools import product

_FRAGMENT_TEMPLATES = {
    "links": [
        '<li><a href="/">{other:1-3}</a></li>',
        '<li><a href="/">{other:3-9}</a></li>',
    ],
    "bar": ['<a href="/">{other:1-2}</a> | '],
    "story": [
        "<p>{main:1-4}</p>",
        "<p>{main:5-25}</p>",
        "<p>{main:25-150}</p>",
        '<p>{main:5-60} <a href="/">{main:1-6}</a> {main:1-30}</p>',
        '<p>{main:2-6} <a href="/">{main:1-5}</a></p>',
        '<p>{main:8-60}</p><p><a href="/">{main:2-12}</a></p><p>{main:8-60}</p>',
        "<h2>{main:1-8}</h2><p>{main:10-80}</p>",
        "<ul><li>{main:1-12}</li><li>{main:1-12}</li></ul>",
        "<blockquote>{main:5-40}</blockquote>",
        "<pre>{main:2-30}</pre>",
        "<table><tr><td>{main:1-3}</td><td>{main:1-3}</td></tr></table>",
    ],
    "loose": ["{main:15-90}<br><br>", "{main:3-15}<br><br>{main:30-90}<br><br>"],
    "boxed": ["<div>{main:20-90}</div><div>{main:2-40}</div>"],
    "inset": [
        "",
        '<div class="ad">{other:1-30}</div>',
        "<aside><p>{other:5-60}</p></aside>",
        '<div class="share">[bar]</div>',
        "<div>[bar]</div>",
        "<ul>[links]</ul>",
        "<h3>{other:1-3}</h3><ul>[links]</ul>",
        '<p><a href="/">{other:3-9}</a></p><p><a href="/">{other:3-9}</a></p>',
        "<form><p>{other:4-25}</p></form>",
    ],
    "remarks": [
        '<div><div><a href="/">{other:1-2}</a> {other:1-3}</div><p>{other:3-70}</p></div>'
    ],
}

_HEADER_TEMPLATES = [
    "",
    "<header><h1>{other:1-4}</h1><p>{other:3-12}</p></header><nav><ul>[links]</ul></nav>",
    '<div class="cookie-banner"><p>{other:10-50}</p></div><nav>[bar]</nav><div>{other:2-30}</div>',
    '<ul class="menu">[links]</ul><div id="masthead"><h1>{other:1-8}</h1></div>',
    "<div>{other:1-20}</div><div><h1>{other:1-8}</h1><ul>[links]</ul></div>",
    '<div>[bar]</div><div class="notice">{other:5-40}</div>',
]

_BODY_TEMPLATES = [
    """<main><article><h1>{main:1-14}</h1>[story][inset][story]</article>
    <div><h2>{other:1-2}</h2>[remarks]</div></main>""",
    """<article><header><h1>{main:1-14}</h1><p>{other:2-8}</p></header>[story][inset]
    <footer>{other:2-12}</footer><div class="comments">[remarks]</div></article>""",
    '<div id="content"><h1>{main:1-12}</h1><div class="entry">[story][inset][story]</div></div>',
    '<div id="main"><h2>{main:1-12}</h2>[story][story]</div>',
    """<div class="story"><h1>{main:1-12}</h1>[inset][boxed]<div>{main:1-5}</div>[inset][boxed]
    <div>{main:1-9}</div></div>""",
    "<div><h1>{main:1-12}</h1><p>{main:40-120}</p>[story][inset][story]</div>",
    """<table><tr><td><ul>[links]</ul></td><td><h1>{main:1-10}</h1>[loose][loose]</td>
    <td>{other:2-15}</td></tr></table>""",
    "<div><div><h1>{main:1-12}</h1></div><div>[boxed][boxed][boxed]</div></div>",
]

_FOOTER_TEMPLATES = [
    "",
    "<aside><h3>{other:1-3}</h3><p>{other:10-60}</p></aside><footer>{other:3-40}</footer>",
    '<section id="comments"><h2>{other:1-2}</h2>[remarks]</section><p>{other:3-60}</p>',
    '<div class="sidebar"><p>{other:10-70}</p><ul>[links]</ul></div><div>{other:3-20}</div>',
    "<div>[remarks]</div><div><h3>{other:1-3}</h3><ul>[links]</ul></div><p>{other:3-12} [bar]</p>",
]

MAIN_WORD = "main"


def generate_example_pages(seed: int = 0) -> Iterator[str]:
    """Generate pages where a block is main text if and only if it starts with :data:`MAIN_WORD`."""
    rng = random.Random(seed)

    def expand_fragments(match: re.Match) -> str:
        return render_template(
            "".join(rng.choices(_FRAGMENT_TEMPLATES[match[1]], k=rng.randint(1, 3)))
        )

    def expand_words(match: re.Match) -> str:
        return " ".join([match[1]] * rng.randint(int(match[2]), int(match[3])))

    def render_template(template: str) -> str:
        return re.sub(
            r"\{(\w+):(\d+)-(\d+)\}",
            expand_words,
            re.sub(r"\[(\w+)\]", expand_fragments, template),
        )

    return (
        render_template("".join(sections))
        for sections in product(_HEADER_TEMPLATES, _BODY_TEMPLATES, _FOOTER_TEMPLATES)
    )
