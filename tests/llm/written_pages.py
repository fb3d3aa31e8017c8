"""Handwritten synthetic HTML pages, independent of the labelled page generator.

The expected main text is delimited by « and ». These markers are stripped before a page is parsed.
"""

import re
from html import unescape

RIVER_TEXT = " ".join(
    ["The river rose slowly through the night, and the village moved its boats uphill."]
    * 4
)
RECIPE_TEXT = "Knead the dough until it no longer sticks to the table, cover it with a damp cloth and leave it in a warm corner."
ASTRONOMY_TEXT = " ".join(
    ["On clear winter evenings the club sets up two telescopes behind the old school."]
    * 3
)
COMMENT_TEXT = " ".join(
    ["I grew up there and I remember the last time it happened, when nobody was ready."]
    * 3
)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
MENU = f"<nav>{LINKS}</nav>"
FOOTER = "<footer>Copyright 2024 The Valley Post. All rights reserved.</footer>"
STORY = f"«<h1>The flood</h1><p>{RIVER_TEXT}</p><p>{RIVER_TEXT}</p>»"
REPLY = f"<div><b>Ann Miller</b><p>{COMMENT_TEXT}</p><a href=#reply>Reply</a></div>"

# Pages with misleading class names, IDs or enclosing elements.
MISLEADING_PAGES = {
    "a class that mentions comments": f'<article class="post comments-open">{STORY}</article>',
    "a class with the subject": f'<article class="post topic-social-policy">{STORY}</article>',
    "an id with the subject": f'<main><section id="binary-search">{STORY}</section></main>',
    "a second-level headline in a form": f"<form><article>«<h2>The flood</h2><p>{RIVER_TEXT}<p>{RIVER_TEXT}»</article></form>",
    "ten words in a form": """<form><article>«<h1>Road closed</h1><p>The bridge stays shut until Monday at noon.»
        </article></form>""",
    "49 words in a form": f"<form><article>«<h1>Flood</h1><p>{' '.join(RIVER_TEXT.split()[:48])}»</article></form>",
    "sections named after their subjects": f"""<article>{STORY}
        «<section id="side-effects"><h2>Side effects</h2><p>{RIVER_TEXT}</p></section>
        <section id="legal-background"><h2>Legal background</h2><p>{RIVER_TEXT}</p></section>»</article>""",
    "one such section": f"""<article>{STORY}
        «<section id="side-effects"><h2>Side effects</h2><p>{RIVER_TEXT}</section>»</article>""",
    "a comment in code": f"""<article>{STORY}
        «<pre>level = 3 <span class="hljs-comment"># metres above the quay</span></pre><p>{RIVER_TEXT}»</article>""",
    "a headline that is a link": f'<article>«<h1><a href="/flood">The flood</a></h1><p>{RIVER_TEXT}<p>{RIVER_TEXT}»</article>',
    "a discussion in the article": f"""<article>{STORY}
        <section class="discussion"><h3>Reader comments</h3>{REPLY}</section></article>""",
    "a discussion after it": f"""<main><article>{STORY}</article>
        <section class="discussion"><h3>Reader comments</h3>{REPLY * 2}</section></main>""",
    "a discussion beside it": f"""<main>{STORY}
        <section class="discussion"><h3>Reader comments</h3>{REPLY}</section></main>""",
    "plain comments in its box": f"<div>{STORY}<h3>3 comments</h3>{f'<div>{COMMENT_TEXT}</div>' * 3}</div>",
    "comment paragraphs in its box": f"<article>{STORY}<h3>3 comments</h3>{f'<div><p>{COMMENT_TEXT}</div>' * 3}</article>",
}

# Full pages modelled on common site layouts.
SITES = {
    "blog": f"""<div id=page class=site><header class=site-header><p class=site-title><a href=/>Crumbs</a>
        <p class=site-description>Notes from a small kitchen</header>{MENU}<div id=content class=site-content>
        <main><article class="post-12 post type-post category-cookies tag-share"><header class=entry-header>
        «<h1 class=entry-title>A loaf for Sunday</h1>»</header><div class=entry-content>«<p>{RECIPE_TEXT}<h2>You need</h2>
        <ul><li>500 g flour<li>Salt<li>A cube of yeast</ul><p>{RECIPE_TEXT} {RECIPE_TEXT}<p>Enjoy!</p>»
        <div class=sharedaddy><h3>Share this:</h3>{LINKS}</div></div>
        <footer class=entry-footer>Posted in <a href=/b>Baking</a></footer></article>
        <div id=comments class=comments-area><h2 class=comments-title>2 thoughts on this loaf</h2>
        <ol class=comment-list>
        {f'<li class=comment><article class=comment-body><footer>Bo says:</footer><p>{COMMENT_TEXT}</article>' * 2}</ol>
        <div id=respond><h3>Leave a Reply</h3><form><p>Your address will not be published.</form></div></div></main>
        <aside class=widget-area><section class=widget><h2>About me</h2><p>{ASTRONOMY_TEXT}</section></aside></div>{FOOTER}""",
    "news": f"""<div class=cookie-banner><p>We use cookies to count our visitors. <a href=/p>Learn more</a></div>
        <header><a href=/>The Valley Post</a>{MENU}</header><main><article>«<h1>Village moves its boats uphill</h1>
        <p class=standfirst>The water is expected to peak on Friday.</p><figure><img src=a.jpg>
        <figcaption>Boats on the church square</figcaption></figure><p>{RIVER_TEXT}</p>»
        <div class=ad-slot>Advertisement</div>«<p>{ASTRONOMY_TEXT}<blockquote>We have never seen it this high.</blockquote>
        <p>{RECIPE_TEXT}»</article><section class=more><h2>More stories</h2>
        {'<article><h3><a href=/x>Council delays the new bridge</a></h3><p>A vote is due in May.</article>' * 3}
        </section></main>{FOOTER}""",
    "manual": f"""<div class=sphinxsidebar role=navigation><h3>Contents</h3>{LINKS}</div><div class=document>
        <div class=body role=main><section id=search-forms>«<h1>Search forms</h1><p>{RECIPE_TEXT}</p>
        <section id=header-fields><h2>Header fields</h2><p>{ASTRONOMY_TEXT}<div class=highlight><pre>find --all</pre></div>
        </section><section id=related-options><h2>Related options</h2><dl><dt>--all<dd>Also looks in closed folders.
        </dl><p>{RECIPE_TEXT}</section>»</section></div></div>
        <div class=footer>Built on 3 May. <a href=/s>Source</a></div>""",
    "table layout": f"""<table width=100%><tr><td colspan=2><img src=logo.gif><font size=5>Star Club</font>
        <tr><td width=150><a href=/>Home</a><br><a href=/d>Dates</a><br><a href=/l>Links</a>
        <td>«<h2>Winter programme</h2><p>{ASTRONOMY_TEXT}<p>{RIVER_TEXT}»
        <tr><td colspan=2><small>Last changed in March. <a href=/m>Mail us</a></small></table>""",
    "one big form": f"""<form id=aspnetForm><div id=top><a href=/>Town hall</a></div><div id=leftnav>{LINKS}</div>
        <div id=ctl00_body>«<h1>Sandbags</h1><p>{RIVER_TEXT}<p>Bring your own gloves.»</div>
        <div id=bottom><a href=/i>Imprint</a> <a href=/p>Privacy</a></div></form>""",
    "encyclopedia": f"""<div id=mw-head>{LINKS}</div><div id=content class=mw-body>«<h1>Flood</h1>»<div id=bodyContent>
        «<p>A <b>flood</b> is <a href=/w>water</a> on <a href=/l>land</a> that is usually dry. {RIVER_TEXT}</p>»
        <div id=toc class=toc><h2>Contents</h2>{LINKS}</div>«<h2>History</h2><p>{ASTRONOMY_TEXT}
        <table class=wikitable><tr><th>Year<th>Level<tr><td>1954<td>4.1 m</table><h2>Causes</h2><p>{RIVER_TEXT}</p>»
        <div id=catlinks>{LINKS}</div></div></div>
        <div id=footer><ul><li>This page was last edited on 2 June.</ul></div>""",
    "utility classes": f"""<div class="flex px-4"><a href=/>Kiln</a><a href=/b>Blog</a></div><div class="mx-auto prose">
        «<h1 class="text-3xl">Why we fire twice</h1><p class=mt-4>{RECIPE_TEXT}<p class=mt-4>{ASTRONOMY_TEXT}
        <p class=mt-4>{RIVER_TEXT}»</div>
        <div class="border-t text-sm"><p>Made in the valley, 2024.</div>""",
    "old blog": f"""<div id=header><h1><a href=/>Night notes</a></h1><div class=description>A diary</div></div>
        <div id=content><div class=post>«<h2><a href=/p>First frost</a></h2>»<div class=entry>«<p>{ASTRONOMY_TEXT}
        <p>{RECIPE_TEXT}»</div>
        </div><h3 id=comments>5 Responses</h3><ol class=commentlist>{f'<li><cite>Jo</cite><p>{COMMENT_TEXT}' * 5}</ol></div>
        <div id=sidebar><h2>Archives</h2>{LINKS}</div><div id=footer><p>Night notes runs on free software.</div>""",
    "brief": f"""{MENU}<article>«<h1>Ferry stops</h1><p>No ferry runs today because of the high water.»</article>
        <aside><h2>About us</h2><p>{ASTRONOMY_TEXT} {ASTRONOMY_TEXT}</aside><section id=comments>{REPLY * 4}</section>{FOOTER}""",
    "no headline": f"{MENU}<div class=text>«<p>{RIVER_TEXT}<p>{ASTRONOMY_TEXT}<p>{RECIPE_TEXT}»</div>{FOOTER}",
    "plain": f"«<h1>Minutes</h1><p>{ASTRONOMY_TEXT}<h2>Decisions</h2><ol><li>Buy a lens.<li>Mend the roof.</ol><p>{RECIPE_TEXT}»",
    "breaks": f"""<div class=menu>{LINKS}</div><div class=story>«<h1>The flood</h1>{RIVER_TEXT}<br><br>{ASTRONOMY_TEXT}»</div>
        <div class=copyright>All texts belong to their authors.</div>""",
}

# Held-out pages, written after the features and the labelled training pages were finalized.
HELD_OUT_SITES = {
    "magazine": f"""<div class=topbar><a href=/in>Log in</a> <a href=/s>Subscribe</a></div>
        <header><h2><a href=/>Field</a></h2>
        {MENU}</header><div class=container><div class=row><div class=col-8><article class="story share-enabled">
        «<h1>The last ferryman</h1><p>{RIVER_TEXT}<h2>Early years</h2><p>{ASTRONOMY_TEXT}<p>{RECIPE_TEXT}»</article></div>
        <div class="col-4 sidebar"><h3>Most read</h3>{LINKS}<p>{RECIPE_TEXT}</div></div></div>{FOOTER}""",
    "questions": f"""{MENU}<main id=faq>«<h1>Questions about the club</h1>
        <details><summary>When do you meet?</summary><p>{ASTRONOMY_TEXT}</details>
        <details><summary>What should I bring?</summary><p>{RECIPE_TEXT}</details>»</main>{FOOTER}""",
    "release notes": f"""<header>{MENU}</header><div class=markdown-body>«<h1>Version 2</h1>
        <p>This release adds two options.
        <h2>Added</h2><ul><li>A switch for quiet runs.<li>Support for <code>zip</code> files.</ul>
        <h2>Fixed</h2><ul><li>The counter no longer skips.</ul><pre>tool --quiet</pre><p>{RECIPE_TEXT}»</div>{FOOTER}""",
    "paper": f"""<div id=banner><a href=/>Journal of Rivers</a></div><article>«<h1>Flood levels since 1900</h1>
        <section class=abstract><h2>Abstract</h2><p>{RIVER_TEXT}</section><section id=related-work><h2>Related work</h2>
        <p>{ASTRONOMY_TEXT}<p>{RECIPE_TEXT}</section><section id=social-costs><h2>Social costs</h2>
        <p>{RIVER_TEXT}</section>»</article>{FOOTER}""",
    "council": f"""<a class=skip href=#m>Skip to content</a><div role=dialog><h2>Cookies</h2><p>{RECIPE_TEXT}</div>
        <header role=banner><p>Valley council</header><div class=breadcrumbs>{LINKS}</div><main id=m><div class=grid>
        <div class=two-thirds>«<h1>Report a blocked drain</h1><p>{ASTRONOMY_TEXT}<ul><li>Note the street.<li>Take a photo.</ul>
        <p>We answer within a week.»</div><aside><h2>Related</h2>{LINKS}</aside></div></main>{FOOTER}""",
    "letter": f"""<div class=nav-wrap>{LINKS}</div><div class="post newsletter-post">«<h1>Issue twelve</h1>
        <h3>On bread and weather</h3>»<div class=body>«<p>{RECIPE_TEXT}<p>{RIVER_TEXT}</p>»
        <form class=subscribe><p>Get every issue by mail.</p><input></form>«<p>{ASTRONOMY_TEXT}»</div></div>
        <div class=comments-section><h4>4 Comments</h4>{REPLY * 4}</div>""",
    "review": f"""{MENU}<div id=wrapper><div id=main>«<h2>A small telescope for children</h2><p>{ASTRONOMY_TEXT}
        <table><tr><td>Weight<td>2 kg<tr><td>Price<td>90 euros</table><p>{RECIPE_TEXT}</p>»<div class=advert>
        <p>{COMMENT_TEXT}</div>
        «<p>We liked it.»</div><div id=right><div class=widget><h3>Newsletter</h3>
        <p>Join 900 readers.</div></div></div>""",
    "poem": f"""{MENU}<article>«<h1>Thaw</h1><p>Ice lets go,<br>the river talks.<p>Boats come home,<br>the ferry walks.»
        </article>{FOOTER}""",
    "interview": f"""<header><h1>The Valley Post</h1>{MENU}</header><article>«<header><h1>We were never afraid</h1>
        <p>A talk with the harbour master</header><p><b>How did it begin?</b><p>{RIVER_TEXT}<p><b>And then?</b>
        <p>{ASTRONOMY_TEXT}</p>»
        <aside><p>Read also: <a href=/x>The great flood</a></aside></article><div id=disqus_thread></div>{FOOTER}""",
    "long thread": f"""{MENU}<div class=entry>«<h1>Open evening</h1><p>{ASTRONOMY_TEXT}»</div>
        <div id=comments><h2>Comments (12)</h2><ul>{f'<li>{REPLY}' * 12}</ul></div>{FOOTER}""",
}


def with_expected(marked: str) -> tuple[str, str]:
    """Return the HTML with its markers stripped, and the expected main text."""
    main_html = re.sub(
        "</?(?:a|b|span)\\b[^>]*>",
        "",
        " ".join(re.findall("«(.*?)»", marked, re.DOTALL)),
    )
    return re.sub("[«»]", "", marked), " ".join(
        unescape(re.sub("<[^>]*>", " ", main_html)).split()
    )


def without_names(html: str) -> str:
    return re.sub(r"""\s(?:class|id)=(?:"[^"]*"|[^\s>]*)""", "", html)
