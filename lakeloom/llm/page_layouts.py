"""Labelled pages from which the weights of main-text extraction are first learnt.

The pages are made up and show common layouts. An element with the attribute
``data-text`` belongs to the article; one with ``data-rest`` inside it does not.
"""

LABELLED_PAGES = [
    """<html><head><title>Harbour reopens</title></head><body>
<header class="header masthead"><div class="logo">Daily Tide</div><p class="tagline">News from the coast</p></header>
<nav class="navbar"><ul class="menu"><li><a href="/">Home</a></li><li><a href="/sport">Sport</a></li></ul></nav>
<main><article data-text class="post content"><header class="entry-header"><h1>Harbour reopens</h1></header><p>The harbour is open again.</p>
<div><p>Ships may enter from <a href="#">Monday</a>.</p></div><ul><li>north pier</li><li>south pier</li></ul>
<aside data-rest class="related">More on this <a href="/x">Storm damage</a></aside>
<footer data-rest class="tags">Filed under harbour</footer></article></main>
<aside class="sidebar widgets"><div class="widget">Most read this week</div></aside>
<footer class="footer"><p>Copyright Daily Tide</p></footer></body></html>""",
    """<body><div id="cookie-notice" class="cookie-banner consent"><p>We use cookies on this page.</p><button>Accept</button></div>
<div id="header">My notes</div><div id="menu"><a href="/">Start</a> <a href="/about">About</a></div>
<div id="content" class="main" data-text><h1>Growing beans</h1><p>Beans need <b>sun</b> and water.</p>
<blockquote>Sow them late.</blockquote><table><tr><th>Month</th><td>May</td></tr></table>
<div class="ad advert" data-rest>Buy seeds now</div><p>Pick them young.</p></div>
<div id="comments" class="comments"><div class="comment"><p>Great article, thank you!</p></div>
<form class="reply"><label>Your comment</label><textarea></textarea></form></div><div id="footer">All rights reserved</div></body>""",
    """<body><div class="layout with-sidebar wrapper"><div class="ads sponsored">Cheap flights today</div>
<section class="article-body entry" data-text><h2 class="headline title">A walk in May</h2><p>We left at dawn.</p><pre>six miles</pre>
<p>The <span>path</span> was dry.</p><figure><img src="a.png"><figcaption class="caption">The path</figcaption></figure>
<div class="share social" data-rest><a href="#">Share</a> <a href="#">Tweet</a></div></section>
<div class="newsletter subscribe signup"><form><p>Get our letter by mail</p><input name="m"></form></div>
<section class="comments discussion disqus"><h3>Reader comments</h3><ol><li>I was there too.</li><li>Nice photo.</li></ol></section>
<div class="breadcrumb">Home / Walks / May</div></div></body>""",
    """<body><div role="banner">Town museum</div><div role="navigation"><a href="/1">Visit</a> <a href="/2">Tickets</a></div>
<div role="alert" class="notice alert">The lift is out of order.</div>
<main data-text><h1>Opening hours</h1><section><h2>Summer</h2><dl><dt>Monday</dt><dd>closed</dd></dl></section><p>Free on Sundays.</p></main>
<div class="promo promotion popup modal"><p>Become a member today and save.</p></div>
<div role="complementary">See also our shop</div><div role="contentinfo" class="copyright legal">Town museum, Main Street</div></body>""",
    """<body><nav>Topics Archive</nav><article data-text><h1>Bread</h1><p>Mix flour and water.<br>Wait an hour.</p>
<div class="text story"><p>Bake it hot.</p></div><ol><li>Mix</li><li>Bake</li></ol>
<section data-rest class="comments"><article class="comment"><p>Mine burnt.</p></article></section></article>
<div class="recommended outbrain teaser">You may also like cakes</div><div class="pagination pager">1 2 3 next</div>
<div class="search login toolbar">Search Sign in</div><footer>Contact us</footer></body>""",
]
