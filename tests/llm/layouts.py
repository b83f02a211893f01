"""Generate random web pages from common components, along with their expected article text. All text is synthetic."""

import random

from tests.llm.corpora import random_words

# Article container templates. ``{}`` is the placeholder for the article's blocks.
WRAPPERS = {
    "article": "<article>{}</article>",
    "main": "<main>{}</main>",
    "named": "<div id=content><div class=post-body>{}</div></div>",
    "unnamed": "<div class=c7>{}</div>",
    "section": "<section>{}</section>",
    "cell": "<table><tr><td>{}</td></tr></table>",
    "bare": "{}",
}


def random_page(rng: random.Random, wrapper: str) -> tuple[str, str]:
    """Return the HTML of a random page and its expected article text."""

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(random_words(rng, rng.randint(min_words, max_words)))

    def make_links(template: str, max_words: int = 2) -> str:
        return "".join(
            template.format(f"<a href=/x>{make_text(1, max_words)}</a>")
            for _ in range(rng.randint(3, 7))
        )

    def sample_parts(parts: list[str], max_parts: int) -> str:
        return "".join(rng.sample(parts, rng.randint(0, max_parts)))

    article_texts = []

    def add_block(tag: str, min_words: int, max_words: int) -> str:
        article_texts.append(make_text(min_words, max_words))
        return f"<{tag}>{article_texts[-1]}</{tag}>"

    def add_linked_paragraph() -> str:
        article_texts.extend([make_text(4, 20), make_text(1, 4), make_text(3, 20)])
        return "<p>{} <a href=/y>{}</a> {}</p>".format(*article_texts[-3:])

    def make_boilerplate() -> str:
        return rng.choice(
            [
                f"<div class=ad-slot>{make_text(5, 30)}</div>",
                f"<aside><p>{make_text(10, 40)}</p></aside>",
                f"<form><p>{make_text(5, 25)}</p><input></form>",
                f"<ul>{make_links('<li>{}', 8)}</ul>",
                f"<script>show('{make_text(5, 9)}')</script>",
            ]
        )

    block_builders = [
        lambda: add_block("p", 15, 90),
        lambda: add_block("p", 1, 6) + add_block("p", 15, 90),
        lambda: add_block("h2", 1, 6) + add_block("p", 15, 90),
        lambda: f"<ul>{add_block('li', 1, 9)}{add_block('li', 1, 9)}</ul>{add_block('p', 15, 90)}",
        lambda: add_block("blockquote", 12, 40),
        lambda: make_boilerplate() + add_block("p", 15, 90),
        add_linked_paragraph,
    ]
    article = (
        add_block("h1", 2, 9)
        + add_block("p", 15, 90)
        + "".join(rng.choice(block_builders)() for _ in range(rng.randint(0, 6)))
    )
    article += add_block("p", 12, 60)

    menus = [
        f"<nav>{make_links('{} ')}</nav>",
        f"<ul>{make_links('<li>{}')}</ul>",
        f"<div>{make_links('{} | ')}</div>",
    ]
    leading_parts = [
        f"<header><a href=/>{make_text(1, 3)}</a><p>{make_text(3, 14)}</p></header>",
        f"<div class=cookie-consent><p>{make_text(15, 50)}</p><button>OK</button></div>",
        f"<div class=advert>{make_text(5, 30)}</div>",
        f"<form><label>{make_text(1, 12)}</label><input></form>",
    ]
    comments = "".join(
        f"<div><b>{make_text(1, 2)}</b><p>{make_text(5, 80)}</p></div>"
        for _ in range(rng.randint(1, 8))
    )
    trailing_parts = [
        f"<aside><h3>{make_text(1, 3)}</h3><p>{make_text(15, 60)}</p></aside>",
        f"<div id=sidebar><p>{make_text(15, 60)}</p>{make_links('<p>{}')}</div>",
        f"<section class=comments><h3>{make_text(1, 3)}</h3>{comments}</section>",
        f"<div><h3>{make_text(1, 3)}</h3><ul>{make_links('<li>{}', 8)}</ul></div>",
    ]
    footers = [
        f"<footer>{make_text(3, 40)}</footer>",
        f"<div class=site-footer><p>{make_text(3, 40)}</p></div>",
    ]
    body = (
        sample_parts(leading_parts, 3)
        + rng.choice(menus)
        + WRAPPERS[wrapper].format(article)
        + sample_parts(trailing_parts, 3)
        + sample_parts(footers, 1)
    )
    page_template = rng.choice(["{}", "{}", "<div id=page>{}</div>"])
    return (
        f"<html><head><title>{make_text(2, 6)}</title></head><body>{page_template.format(body)}</body></html>",
        " ".join(article_texts),
    )
