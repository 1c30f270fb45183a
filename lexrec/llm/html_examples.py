"""Small made-up pages from which the block classifier learns. A "+" marks a block of main text."""

_LONG = "+ The river rose twice that spring and the lower town kept sandbags at every door until the water fell again in May."
_MORE = "+ Nobody had measured the flow before, so the first gauge was a painted post that children liked to move at night."
_MILD = "+ The first winter was mild, and the ice left early in March."
_MEND = "+ Two men rowed out to mend the post."
_AD = "Whoever buys two pairs of our rubber boots before the end of the month gets a third pair for the price of the laces alone."
_LEGAL = "All texts and pictures on these pages belong to the publisher and may be copied only with leave given in writing before."
_LINKS = " ".join(f"<a href=/{town}>{town} and around</a>" for town in ("Upton", "Milford", "Ashby", "Thorne", "Weston", "Norton"))

PAGES = [
    # An article element with furniture around it.
    f"""<body><header><h1>Valley News</h1><a href=/>Home</a></header>
    <nav><ul><li><a href=/a>Town</a><li><a href=/b>Sport</a><li><a href=/c>Weather and roads</a></ul></nav>
    <div class="ad">Boots for every kind of weather, now at half the price in all of our shops until Sunday.</div>
    <article><h1>+ High water</h1><p>{_LONG}</p><p>+ It held.</p><p>{_MORE}</p><p>+ See <a href=/m>the map</a>.</p></article>
    <div>Sign in to read more</div><div>Our journalists work for you every day, also when the river rises and the roads close.</div>
    <aside><p>Most read this week</p><ul><li><a href=/d>Bridge shut</a></ul></aside>
    <section class="comments"><article><p>My cellar was dry all the same, and I live right beside the old mill on the river.</p></article></section>
    <footer>&copy; Valley News, all rights reserved</footer>""",
    f"""<div class="cookie-notice">We use cookies to make this page work as you expect it to work.</div>
    <main><h2>+ Gauges</h2><p>{_MORE}</p><p>+ Yes.</p><ul><li>+ posts</li><li>+ floats</li></ul><p>{_LONG}</p><p>+ <a href=/x>All gauges</a></p><p>+ <a href=/y>All posts by year</a></p><p>+ <a href=/z>All floats</a></p>
    <form><label>Your address</label><button>Send</button></form></main><p>Read on</p><p><a href=/n>Next</a></p>""",
    # Pages without an article element: only words and links tell. Short blocks are main text where
    # text follows them, and so is a link between two paragraphs.
    f"""<div><a href=/>Home</a> <a href=/a>About</a> <a href=/b>Contact</a></div><div><a href=/c>Sign in</a></div>
    <h1>+ High water in the valley</h1><div>{_MILD}</div><div>+ The mill stood.</div><div>{_MORE}</div><h2>+ What came after</h2><div>{_MEND}</div>
    <div>+ <a href=/m>The map of all gauges</a></div><div>{_MORE}</div>
    <div><a href=/d>More about the river and its many floods over the last two hundred years in the valley</a></div>
    <div>Call us on any day</div><div><a href=/e>Imprint</a></div><div>All rights reserved here</div>""",
    f"""<table><tr><td><a href=/1>One</a><td><a href=/2>Two</a><td><a href=/3>Three</a></table><div>Page 3 of 9</div>
    <div><a href=/4>Archive of all pages</a></div><h1>+ Posts</h1><p>{_MEND}</p><p>+ So it stayed for years.</p><p>{_MILD}</p>
    <p>+ <a href=/t>Gauges of the lower town</a></p><p>{_MEND}</p><p>+ Then came the floats.</p><p>{_MILD}</p>
    <div>Was this page of any help?</div><div><a href=/5>Back</a></div><div>Printed 2 times</div><div><a href=/6>Top</a></div>""",
    # A long list of links is no text, and does not make main text of what stands before it.
    f"""<div>All our towns</div><div>{_LINKS}</div><h1>+ Old posts</h1><p>{_MILD}</p><p>+ Few were kept.</p><p>{_MEND}</p>
    <div>Read more</div><div>{_LINKS}</div><div>More from the valley and its towns</div><div>{_LINKS}</div>""",
    f"""<div>{_LINKS}</div><div>Our best stories</div><div>{_LINKS}</div><p>{_MILD}</p><p>{_MEND}</p><div>{_LINKS}</div><div>Also on these pages</div><div>{_LINKS}</div>""",
    f"""<div>Welcome to our pages</div><div><a href=/>Start</a></div><p>{_MEND}</p><p>{_MILD}</p><div>Share this with friends</div><div><a href=/7>By letter</a></div>""",
    # Furniture can be long, and an article can be short.
    f"""<nav><a href=/>Start</a></nav><div class="ad">{_AD}</div><article><h1>+ Closed</h1><p>+ Closed today.</p><p>+ Open again tomorrow.</p></article>
    <footer>{_LEGAL}</footer>""",
    f"""<div id="banner">{_LEGAL}</div><article><p>+ <a href=/p>Before</a></p><p>+ <a href=/q>After</a></p><p>+ No.</p><p>+ Not yet, they say.</p><p>+ Ask again.</p></article>
    <aside class="related"><p>{_AD}</p><p>{_LEGAL}</p></aside><footer><p>{_LEGAL}</p></footer>""",
    f"""<section class="comments"><p>{_AD}</p><p>{_LEGAL}</p><p>{_AD}</p></section><footer>{_AD}</footer>""",
    f"""<div>{_AD}</div><article><h2>+ Two lines</h2><p>+ One.<p>+ Two.</article><div>{_LEGAL}</div><div>{_AD}</div>""",
    "<p>+ Moved to the new hall.</p>",
    "<p>+ Closed.</p>",
    f"<p>{_LONG}</p>",
    f"<p>{_MILD}</p>",
    f"<p>{_MEND}</p>",
    f"<p>{_MORE}</p><p>{_LONG}</p>",
]
