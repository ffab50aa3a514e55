"""Attribution of purchases to the channels that preceded them."""
