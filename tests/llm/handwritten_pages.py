"""Synthetic pages in common site-builder layouts, with article classes and IDs that resemble boilerplate."""

TITLE = "Why the old harbour silted up"
PARAGRAPHS = [
    "For three centuries the harbour took ships of any size, and the town grew rich on the wool that they carried.",
    "Then a storm moved the mouth of the river two miles to the east. Within a generation the quays stood in a meadow.",
    "Surveyors have now traced the former channel, and found the ribs of a barge beneath the market square.",
]
_HEADLINE = f"<h1>{TITLE}</h1>"
_BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
_ADVERT = """<div class="ad-slot">Sail away this summer with our lowest fares, for a limited time and while seats
last.</div>"""
_COMMENT = """<li><b>A reader</b><p>My grandmother always said that there was a boat under the square, and nobody
believed her.</p>"""
_ARTICLES = {
    "paywall": f'<article>{_HEADLINE}<div class="subscriber-content">{_BODY}</div></article>',
    "spacing": f'<article>{_HEADLINE}<div class="article-body padding-top">{_BODY}{_ADVERT}</div></article>',
    "builder": f'<main>{_HEADLINE}<div class="elementor-widget-container">{_BODY}</div></main>',
    "category": f'<div>{_HEADLINE}<div class="post category-social">{_BODY}{_ADVERT}</div></div>',
    "nested": f'<article>{_HEADLINE}<div class="widget"><div class="widget__inner">{_BODY}</div></div></article>',
    **{
        name: f'<article>{_HEADLINE}<section><p>{PARAGRAPHS[0]}</section><section id="{name}"><p>{PARAGRAPHS[1]}'
        f"</section><section><p>{PARAGRAPHS[2]}</section></article>"
        for name in ("research", "discussion")
    },
}
_PAGE = f"""<nav><a href="/">Home</a> <a href="/news">News</a></nav>{_ADVERT}{{}}
<div id="comments"><h3>Four comments</h3><ol>{_COMMENT * 4}</ol></div><footer>All rights reserved.</footer>"""

HANDWRITTEN = {
    name: (_PAGE.format(article), " ".join([TITLE, *PARAGRAPHS]))
    for name, article in _ARTICLES.items()
}
