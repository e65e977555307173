"""Tables, lists and visibility rules of rendered pages."""

import random

import pytest

from gamepulse.llm import html


@pytest.mark.parametrize("seed", range(20))
def test_generated_tables_keep_every_cell_in_its_column(seed):
    rng = random.Random(seed)
    columns = rng.randint(1, 6)
    grid = [[["".join(rng.choices("abcxyz", k=rng.randint(1, 12))) for _ in range(rng.randint(1, 3))] for _ in range(columns)] for _ in range(rng.randint(1, 8))]
    page = "<table>" + "".join("<tr>" + "".join(f"<td>{'<br>'.join(cell)}" for cell in row) for row in grid) + "</table>"
    widths = [max(len(line) for row in grid for line in row[k]) for k in range(columns)]
    want = []
    for row in grid:
        for n in range(max(map(len, row))):
            cells = [(cell[n] if n < len(cell) else "").ljust(width) for cell, width in zip(row, widths)]
            want.append("  ".join(cells).rstrip())
    assert html.render(html.build_tree(page)) == "\n".join(want)


@pytest.mark.parametrize(
    "page, shown",
    [
        # A table that lays out a page is read cell by cell, with its paragraphs and lists.
        (
            "<table><tr><td><ul><li>Home<li>About</ul><td><h1>News</h1><p>First para.</p><ul><li>a<li>b</ul></table>",
            "- Home\n- About\n\nNews\n\nFirst para.\n\n- a\n- b",
        ),
        (f"<table><tr><td>{'run ' * 60}<td>next</table>", f"{'run ' * 60}".strip() + "\nnext"),
        ("<table role=presentation><tr><td>a<td>b</table>", "a\nb"),
        # Cells that span columns or rows keep the later cells under their headings.
        ("<table><tr><th colspan=2>Name<th>Age<tr><td>Ann<td>Lee<td>30</table>", "Name      Age\nAnn  Lee  30"),
        ("<table><tr><th>Day<th>Hour<tr><td rowspan=2>Monday<td>1<tr><td>2</table>", "Day     Hour\nMonday  1\n        2"),
        ("<table><caption>T</caption><tr><td>a<td><table><tr><td>b<td>c<tr><td>d</table></table>", "T\na  b  c\n   d"),
        # Visibility by attributes, inline styles and simple rules of style sheets.
        ("<style>.x, #y {display:none} p.z {visibility: hidden} @media print { b {display: none} }</style><b class=x>1</b><i id=y>2</i><p class=z>3<u style='visibility:visible'>4</u></p><b>5</b>", "4\n\n5"),
        ("<style>.x{display:none} .x{display:block}</style><b class='a x'>shown</b><b style='display: none'>not</b>", "shown"),
        ("<ol start=3><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n8. c"),
        ("<select><option>one<option selected>two</select> <input type=submit value=Go><input value=typed>", "two Go"),
    ],
)
def test_layout(page, shown):
    assert html.render(html.build_tree(page)) == shown


def test_nested_tables_and_wide_spans_take_linear_time():
    deep = html.render(html.build_tree("<table><tr><td><p>a<p>b" * 5000))
    assert deep.count("a") == 5000
    html.render(html.build_tree("<table>" + "<tr><td colspan=1000 rowspan=0>a<td>b" * 20_000))
