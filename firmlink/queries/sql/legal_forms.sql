-- The legal forms that a name may end in.
SELECT ['incorporated', 'inc', 'llc', 'corporation', 'corp', 'company', 'co', 'ltd', 'lp', 'llp']
