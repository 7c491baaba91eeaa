"""Synthetic web pages in varied layouts, each paired with its ground-truth article lines."""

from tests.llm.corpora import random_text

HEADLINE_TEMPLATES = [
    "<h1>{}</h1>",
    "<h2>{}</h2>",
    "<header><h1>{}</h1></header>",
    "<div><h1>{}</h1></div>",
]
PARAGRAPH_TEMPLATES = [
    "<p>{}</p>",
    "<div>{}</div>",
    "<section><p>{}</p></section>",
    "{}<br><br>",
]
AD_TEMPLATES = ["", '<a href="/ad">{}</a>', "<span>Advertisement</span><p>{}</p>"]
COMMENT_TEMPLATES = [
    "",
    '<div><a href="/user">Kim</a><p>{}</p></div>',
    "<div><b>Kim</b> <time>May 3</time><p>{}</p></div>",
    "<article><b>Kim</b><p>{}</p></article>",
    '<li><span>Kim</span><p>{}</p><a href="#reply">Reply</a></li>',
]
CONTAINER_TEMPLATES = {
    "tags": '<{tag} class="{name}">{content}</{tag}>',
    "classes": '<div class="{name}">{content}</div>',
    "nothing": "<div>{content}</div>",
}


def generate_random_page(rng, markup_style):
    """Return a random HTML page and its article lines. Boilerplate is wrapped in `CONTAINER_TEMPLATES[markup_style]`."""

    def random_words(min_words, max_words):
        return random_text(rng, rng.randint(min_words, max_words))

    def render_menu():
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{i}">{random_words(1, 3)}</a></li>' for i in range(6)
            )
            + "</ul>"
        )

    def wrap(tag, class_name, content):
        return content and CONTAINER_TEMPLATES[markup_style].format(
            tag=tag, name=class_name, content=content
        )

    title = random_words(4, 9)
    paragraphs = [random_words(15, 90) for _ in range(rng.choice([1, 3, 12]))]
    blocks = list(map(rng.choice(PARAGRAPH_TEMPLATES).format, paragraphs))
    blocks.insert(
        1, wrap("aside", "advert", rng.choice(AD_TEMPLATES).format(random_words(6, 12)))
    )
    body = (
        rng.choice(["{}", "<div>{}</div>"]).format("".join(blocks))
        + f"<form><p>{random_words(9, 20)}</p><input></form>"
    )
    comments = "".join(
        map(
            rng.choice(COMMENT_TEMPLATES).format,
            [random_words(8, 60) for _ in range(rng.randint(2, 7))],
        )
    )
    comments = wrap(
        "section",
        "comments",
        comments and rng.choice(["", "<h3>4 Comments</h3>"]) + comments,
    )

    wrapper_tag = rng.choice(["article", "main", "div", "section"])
    article_template = rng.choice(
        ["<{0}>{1}{2}{3}</{0}>", "<{0}>{1}{2}</{0}>{3}", "{1}<{0}>{2}</{0}>{3}"]
    )
    article = article_template.format(
        wrapper_tag, rng.choice(HEADLINE_TEMPLATES).format(title), body, comments
    )
    logo = rng.choice(["{}", "<h1>{}</h1>"]).format('<a href="/">Site</a>')
    header = wrap("header", "header", logo + wrap("nav", "menu", render_menu())) + wrap(
        "div", "cookie", f"<p>{random_words(20, 45)}</p>"
    )
    sidebar = wrap(
        "aside",
        "sidebar",
        f"<h3>About</h3><p>{random_words(15, 40)}</p>{render_menu()}",
    )
    footer = wrap("footer", "footer", f"{render_menu()}<p>{random_words(10, 40)}</p>")
    return (
        f"<title>{title} | Site</title>{header}<div><div>{article}</div>{sidebar}</div>{footer}",
        [title, *paragraphs],
    )
