"""Synthetic labelled pages in common layouts, for fitting extraction weights without annotated data."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from touchline.frames.columns import create_local_df

# Placeholders: {body} is the main text, {links} a list of links, {line} a few words and {prose} a paragraph.
_LAYOUTS = (
    "<header><h1>{line}</h1><nav>{links}</nav></header><main><article>{body}</article><section id=comments>"
    "<h2>{line}</h2><p>{prose}</p><p>{prose}</p></section></main><aside><p>{prose}</p></aside><footer>{line}</footer>",
    "<div>{links}</div><div>{prose}</div><article>{body}</article>"
    "<div><h3>{line}</h3><p>{prose}</p></div><p>{line}</p>",
    "<div class=cookie-notice><p>{prose}</p></div><div id=menu>{links}</div><div class=post>{body}</div>"
    "<div class=sidebar>{links}</div><form><p>{line}</p><button>{line}</button></form><div id=footer>{prose}</div>",
    "<div id=content><header>{line}</header><div>{links}</div><div>{body}</div>"
    "<div>{links}</div><div>{line}</div></div>",
    "<div class=navbar>{links}</div><div class=ad>{line}</div><div>{body}</div>"
    "<div class=comments><p>{prose}</p></div>",
    "<div><div>{line}</div>{links}</div><div><div>{body}</div><div>{links}</div></div><div>{line} <a>{line}</a></div>",
    "<table><tr><td>{links}</td><td>{body}</td></tr><tr><td><a>{line}</a> | <a>{line}</a></td></tr></table>",
    "<div><h1>{line}</h1></div><nav>{links}</nav><main>{body}</main><div><p>{prose}</p></div>",
    "<nav>{links}</nav>{body}<footer><p>{prose}</p></footer>",
    "<div>{links}</div>{body}<div>{line} <a>{line}</a></div>",
)

# Templates for the first block of the main text, its remaining blocks, and the boilerplate between them.
_OPENINGS = (*["<h1>{line}</h1>"] * 2, "<p>{prose}</p>")
_BLOCKS = (
    *["<p>{prose}</p>"] * 4,
    "<p>{line}</p>",
    "<p>{prose} <a href='/more'>{line}</a> {line}</p>",
    "<p><b>{line}</b> {prose}<br>{line}</p>",
    "<h2>{line}</h2>",
    "<ul><li>{line}</li>\n<li>{prose}</li></ul>",
    "<blockquote><p>{prose}</p></blockquote>",
    "<div>{prose}</div>",
    "<table><tr><td>{line}</td>\n<td>{prose}</td></tr></table>",
)
_INSERTS = (
    "<div class=ad><a>{line}</a></div>",
    "<aside><p>{prose}</p>{links}</aside>",
    *[""] * 14,
)

_PAGES_PER_LAYOUT = 60


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_words(min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{rng.randrange(10_000)}"
            for _ in range(rng.randint(min_words, max_words))
        )

    def generate_links() -> str:
        items = "".join(
            f"<li><a href='/'>{generate_words(1, 3)}</a></li>"
            for _ in range(rng.randint(3, 8))
        )
        return f"<ul>{items}</ul>"

    generators = {
        "line": lambda: generate_words(1, 12),
        "prose": lambda: generate_words(15, 50),
        "links": generate_links,
    }
    return re.sub(
        r"\{(line|prose|links)\}", lambda match: generators[match[1]](), template
    )


def generate_labelled_pages(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate a few hundred rows of ``html`` with the ground-truth main ``text``."""
    rng, rows = random.Random(seed), []
    for layout in _LAYOUTS * _PAGES_PER_LAYOUT:
        templates = (rng.choice(_OPENINGS), *rng.choices(_BLOCKS, k=rng.randint(3, 12)))
        blocks = [_fill_template(template, rng) for template in templates]
        body = (
            "".join(
                block + _fill_template(rng.choice(_INSERTS), rng)
                for block in blocks[:-1]
            )
            + blocks[-1]
        )
        text = re.sub("<[^>]*>", "", "\n".join(blocks).replace("<br>", " ")).replace(
            "\n", "\n\n"
        )
        rows.append(
            (
                f"<html><body>{_fill_template(layout, rng).replace('{body}', body)}</body></html>",
                text,
            )
        )
    return create_local_df(spark, rows, "html string, text string")
