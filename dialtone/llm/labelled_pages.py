"""Pages whose main text is marked, to train the extraction from.

They are written by rule: every page has one way of holding its article, and parts
around and inside it that do not belong to the text.  The words are made up."""

from __future__ import annotations

import random

MAIN = "data-main-text"
LEFT_OUT = "data-left-out"

# Names that sites give to the element around an article, and to other parts.
ARTICLE_NAMES = "article content main post entry story body text page blog news detail prose".split()
OTHER_NAMES = """nav menu navigation navbar breadcrumb breadcrumbs header masthead banner logo top footer foot bottom
copyright legal sidebar side aside widget related recommended more popular trending ad ads advert advertisement
advertising sponsor sponsored promo promotion cookie cookies consent notice alert gdpr popup modal overlay newsletter
subscribe signup login search form comment comments reply replies respond discussion disqus share sharing social
follow tags tag meta byline author pagination pager toolbar skip contact feedback rating poll survey""".split()


def _words(pick: random.Random, low: int, high: int) -> str:
    return " ".join("".join(pick.choices("aeioulnrst", k=pick.randint(2, 8))) for _ in range(pick.randint(low, high))) + "."


def _article(pick: random.Random) -> str:
    parts = [f"<h1>{_words(pick, 3, 9)}</h1>"]
    if pick.random() < 0.15:  # many short paragraphs are a text, too
        parts.append(f"<p>{_words(pick, 1, 4)}</p>" * pick.randint(20, 80))
    for _ in range(pick.randint(1, 6)):
        parts.append(pick.choice([
            "<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{} <a href='#'>see</a> {}</p>", "<h2>{}</h2>", "<h3>{}</h3>", "<section>{}</section>", "<blockquote><p>{}</p></blockquote>",
            "<ul><li>{}</li><li>{}</li></ul>", "<div>{}</div>", "<section><p>{}</p></section>", "<pre>{}</pre>",
            "<table><tr><td>{}</td><td>{}</td></tr></table>", "<figure><figcaption>{}</figcaption></figure>",
        ]).format(_words(pick, 1, 60), _words(pick, 1, 30)))
    return "".join(parts)


def _other(pick: random.Random, name: str) -> str:
    links = "".join(f"<li><a href='#'>{_words(pick, 1, 3)}</a></li>" for _ in range(pick.randint(2, 6)))
    head = pick.choice(["h1", "h2", "h3", "h4"])
    inside = pick.choice([f"<ul>{links}</ul>", f"<p>{_words(pick, 3, 60)}</p>", _words(pick, 2, 40),
                          f"<{head}>{_words(pick, 1, 5)}</{head}>", f"<p>{_words(pick, 1, 5)}</p>" * pick.choice([2, 20]),
                          f"<div><p>{_words(pick, 5, 60)}</p></div>",
                          f"<{head}>{_words(pick, 1, 4)}</{head}><p>{_words(pick, 5, 50)}</p><p>{_words(pick, 5, 50)}</p>"])
    plain = {"nav": "nav", "menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "aside": "aside",
             "form": "form", "search": "form", "login": "form"}
    if name in plain and pick.random() < 0.7:
        return f"<{plain[name]} {LEFT_OUT}>{inside}</{plain[name]}>"
    return f"<{pick.choice(['div', 'div', 'section', 'ul' if inside.startswith('<ul') else 'div'])} {LEFT_OUT} class='{name}'>{inside}</div>"


def labelled_pages(count: int = 300) -> list[str]:
    """``count`` pages; the same each time."""
    pick, pages = random.Random(5), []
    for i in range(count):
        name = ARTICLE_NAMES[i % len(ARTICLE_NAMES)]
        tag = pick.choice(["article", "main", "div", "div", "section"])
        label = pick.choice([f" class='{name}'", f" id='{name}'", "" if tag in ("article", "main") else f" class='{name}'"])
        others = [_other(pick, OTHER_NAMES[(7 * i + k) % len(OTHER_NAMES)]) for k in range(7)]
        inner = _article(pick)
        for _ in range(i % 3):
            inner += _other(pick, pick.choice(OTHER_NAMES)) + pick.choice(["", f"<p>{_words(pick, 1, 40)}</p>"])
        body = f"<{tag}{label} {MAIN}>{inner}</{tag}>"
        if i % 4 == 0:
            body = f"<div class='{pick.choice(['wrapper', 'container', 'page', 'row', 'main'])}'>{body}{others.pop()}</div>"
        pages.append(f"<html><body>{''.join(others[:3])}{body}{''.join(others[3:])}</body></html>")
    return pages
