"""Default names of the two compared shops and of their crawl logs."""

# Publishes a category tree and listing pages, plus detail, review and comment responses per product.
SHOP_A = "shop_a"
# Publishes sitemaps and collections of products with variants.
SHOP_B = "shop_b"

COMPARED_SHOPS = (SHOP_A, SHOP_B)

# The logs merged into the consolidated catalog, highest priority first.
LOG_PRIORITY = ("shop_a_full", "shop_a_listing", "shop_b_full")

# Log name suffix that marks a full crawl of a shop.
FULL_CRAWL_SUFFIX = "_full"
