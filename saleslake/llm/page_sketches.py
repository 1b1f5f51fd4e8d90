"""Sketches of web pages whose text blocks are labelled, to train the block classifier.

``{12}`` stands for twelve words.  A block that starts with ``+`` belongs to the article, one that
starts with ``-`` does not.  The layouts are made up after common kinds of pages.
"""

SKETCHES = (
    # An article in its own element between a menu and a footer.
    """<nav><ul><li><a>-{1}</a><li><a>-{2}</a><li><a>-{1}</a></ul></nav><div class="ad">-{12}</div>
    <article><h1>+{8}</h1><p>+{70}</p><p>+{3}</p><p>+{25} <a>{4}</a> {9}</p><h2>+{3}</h2><p>+{120}</p><p>+{1}</p>
    </article><footer>-{14}</footer>""",
    """<header><h1>-{3}</h1><p>-{11}</p></header><main><h1>+{6}</h1><p>+{15}</p><ul><li>+{5}<li>+{9}<li><a>+{4}</a>
    </ul><blockquote>+{30}</blockquote><form><p>-{9}</p><label>-{2}</label></form><p>+{44}</p></main>
    <aside><h3>-{2}</h3><p>-{60}</p><p><a>-{8}</a></p></aside><footer><p>-{22}</p><a>-{2}</a></footer>""",
    # A short article with long adverts, notices and reader comments.
    """<div class="cookie-notice"><p>-{45}</p><a>-{2}</a></div><article><header><h1>+{5}</h1><p>+{4}</p></header>
    <p>+{18}</p><div class="ad">-{35}</div><p>+{2}</p><section id="comments"><h3>-{2}</h3><p>-{80}</p><p>-{7}</p>
    <article><p>-{33}</p></article></section></article><div class="sidebar"><p>-{50}</p><p>-{90}</p></div>""",
    # Pages that do not mark their article: only words and links tell.
    """<div><a>-{1}</a> <a>{1}</a> <a>{2}</a></div><table><tr><td><a>-{2}</a><td><a>-{3}</a></table><div><h1>+{7}</h1>
    <p>+{55}</p><p>+{80} <a>{5}</a> {14}</p><h2>+{4}</h2><p>+{35}</p><p>+{9}</p><p>+{62}</p></div>
    <div><a>-{6}</a></div><div><a>-{7}</a></div><div>-{5}</div>""",
    """<div>-{2}</div><div><a>-{2}</a> | <a>{2}</a></div><h1>+{9}</h1><div>+{21}</div><div>+{150}</div><div>+{12}</div>
    <div>+{47}</div><ul><li><a>-{9}</a><li><a>-{11}</a><li><a>-{8}</a></ul><p>-{4} <a>{3}</a></p><p>-{6}</p>""",
    """<div><a>-{3}</a></div><p>-{9}</p><h1>+{5}</h1><p>+{24}</p><p>+{33} <a>{3}</a></p><p>+{52}</p><p>+{19}</p><p>+{28}</p>
    <ul><li><a>-{2}</a><li><a>-{5}</a></ul><div>-{11}</div><div>-{3}</div>""",
    """<ul><li><a>-{1}</a><li><a>-{1}</a></ul><h2>+{8}</h2><div>+{17}</div><div>+{40}</div><div><a>-{12}</a></div>
    <h2>+{6}</h2><div>+{30}</div><div>+{58}</div><div><a>-{14}</a> {6}</div><p>-{13}</p>""",
    # A page that lies in one form as a whole, as some servers write it.
    """<form><div><a>-{2}</a></div><div>-{3}</div><h1>+{6}</h1><p>+{65}</p><p>+{90}</p><p>+{31}</p><div>-{4}</div>
    <div><a>-{3}</a></div></form><form><p>-{8}</p><p>-{3}</p></form>""",
    # Nothing but menus and notices.
    """<ul><li><a>-{2}</a><li><a>-{3}</a><li><a>-{2}</a></ul><p>-{5}</p><p>-{3}</p>
    <div class="newsletter">-{26}</div><div role="navigation">-{40} <a>{30}</a></div>""",
)
