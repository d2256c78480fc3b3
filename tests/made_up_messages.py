"""Order messages invented for tests."""

import datetime as dt


def message(number, tenant, day, items=2):
    """A made-up order message of one user with some items, and one item nobody ordered."""
    user = f"U{number}"
    item = "<ITEM><USER_ID>{}</USER_ID><ITEM_ID>I{}</ITEM_ID><ITEM_NAME>Pen</ITEM_NAME><PRICE>1</PRICE></ITEM>"
    body = f"<HEADER><USER_ID>{user}</USER_ID><NAME>Kim</NAME><ADDRESS>Seoul</ADDRESS><STATUS>N</STATUS></HEADER>"
    body += "".join(item.format(user, i) for i in range(items)) + item.format("nobody", 9)
    at = dt.datetime(2026, 3, day, 9, 0, number)
    return f"m{number}", tenant, at, bytearray((body if items else "<HEADER>").encode())
