"""Plain single-machine versions of the text operators, by their definitions."""
import re,hashlib,collections
sha=lambda s: hashlib.sha256(s.encode()).hexdigest()
LOW=str.maketrans('ABCDEFGHIJKLMNOPQRSTUVWXYZ','abcdefghijklmnopqrstuvwxyz')


def line_dedup(rows):
    WS=' \t\n\x0b\x0c\r'
    key=lambda l:l.strip(WS).translate(LOW)
    h=collections.defaultdict(set)
    for i,t in rows:
        for l in (t or '').split('\n'):
            if len(key(l))>=20: h[key(l)].add(i)
    out=[]
    for i,t in rows:
        ls=(t or '').split('\n'); kept=[l for l in ls if not(len(key(l))>=20 and len(h[key(l)]-{None})>=3 and i!=max(h[key(l)]-{None}))]
        out.append((i,len(ls),len(ls)-len(kept),sha('\n'.join(kept))))
    return out
W=re.compile(r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')


def benchmark_overlap(rows,items):
    win=collections.defaultdict(set)
    for i,t in items:
        w=W.findall((t or '').translate(LOW))
        if w and i is not None:
            for s in range(max(1,len(w)-12)): win[tuple(w[s:s+13])].add(str(i))
    lens=sorted({len(x) for x in win}); out=[]
    for i,t in rows:
        w=W.findall((t or '').translate(LOW)); hit=set(); it=set()
        for L in lens:
            for s in range(len(w)-L+1):
                x=win.get(tuple(w[s:s+L]))
                if x: it|=x; hit.update(range(s,s+L))
        out.append((i,len(w),len(hit),len(it),sha(','.join(sorted(it))),bool(hit) and 20*len(hit)>=len(w)))
    return out
def luhn(d):
    s=0
    for i,c in enumerate(reversed(d)):
        x=int(c)*(1+i%2); s+=x-9*(x>9)
    return s%10==0
def join(sp,kinds): return ','.join(f'{k}:{a}:{b}' for a,_,b,k in sorted((a,kinds.index(k),b,k) for k,a,b in sp))


def secrets(rows):
    out=[]
    A=re.compile(r'''(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)''',re.I|re.A)
    for i,t in rows:
        t=t or ''
        a=[('assign',*m.span()) for m in A.finditer(t) if len(m[2])>=6]
        b=[('access',*m.span()) for m in re.finditer(r'AKIA[A-Z0-9]+',t) if len(m[0])>=20]
        c=[('hex',*m.span()) for m in re.finditer(r'[0-9a-f]+',t) if len(m[0])>=24]
        out.append((i,len(a),len(b),len(c),sha(join(a+b+c,['assign','access','hex']))))
    return out


def personal_data(rows):
    out=[]
    for i,t in rows:
        t=t or ''
        e=[('email',*m.span()) for m in re.finditer(r'[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+',t)]
        p=[('ip',*m.span()) for m in re.finditer(r'[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)',t) if all(int(x)<=255 for x in m[0].split('.'))]
        c=[('card',*m.span()) for m in re.finditer(r'[0-9]([\x20-]?[0-9])+',t) if 14<=len(d:=re.sub('[ -]','',m[0]))<=19 and luhn(d)]
        f=[('phone',*m.span()) for m in re.finditer(r'\+[0-9][\x20().0-9-]+[0-9]',t) if 10<=len(re.sub('[^0-9]','',m[0]))<=15]
        out.append((i,len(e),len(p),len(c),len(f),sha(join(e+p+c+f,['email','ip','card','phone']))))
    return out


def neighbours(rows,k=20):
    import numpy as np,math
    v={}
    for i,x in rows:
        if x is not None and all(y is not None and math.isfinite(y) for y in x): v.setdefault(i,[math.floor(64*float(y)) for y in x])
    ids=sorted(v); M=np.array([v[i] for i in ids]); out=[]
    for n,i in enumerate(ids):
        if i%20==0:
            s=M@M[n]; o=[j for j in np.lexsort((np.array(ids),-s)) if j!=n][:k]
            out+=[(i,r+1,ids[j],int(s[j])) for r,j in enumerate(o)]
    return out


def near_duplicates(rows):
    S=[]
    for i,t in rows:
        w=re.findall('[^\x20\x09-\x0D]+',(t or '').translate(LOW)); S.append({tuple(w[k:k+5]) for k in range(max(1,len(w)-4))} if w else set())
    inv=collections.defaultdict(list)
    P=list(range(len(rows)))
    def f(a):
        while P[a]!=a: P[a]=P[P[a]]; a=P[a]
        return a
    for n,s in enumerate(S):
        c=collections.Counter(m for x in s for m in inv[x])
        for m,k in c.items():
            if 100*k>=80*(len(s)+len(S[m])-k): P[f(n)]=f(m)
        for x in s: inv[x].append(n)
    best={}
    for n,(i,_) in enumerate(rows): best[f(n)]=min(best.get(f(n),1<<60),i)
    return [(i,len(s),best[f(n)]) for n,((i,_),s) in enumerate(zip(rows,S))]


def vector_codes(rows, parts=8, entries=16, rounds=6):
    """Codes of (id, label, vector) rows by plain squared distances."""
    import math
    whole = sorted((i, l, [math.floor(4096 * float(x)) for x in v]) for i, l, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(whole[0][2]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for _, _, v in whole[:entries]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = collections.defaultdict(list)
            for _, _, v in whole:
                members[near(cut(v, p), book)[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    digest = sha(",".join(str(x) for book in books for e in book for x in e))
    found = [(i, l, [near(cut(v, p), books[p]) for p in range(parts)]) for i, l, v in whole]
    errors = collections.Counter()
    for _, l, f in found:
        errors[l] += sum(d for d, _ in f)
    return [(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), errors[l], digest) for i, l, f in found]


def target_sample(rows, target, percent=10, longest=1, least=20, buckets=10000, seed=2024):
    import math, zlib
    words = lambda t: W.findall((t or '').translate(LOW))
    def features(t):
        w = words(t)
        return [zlib.crc32(" ".join(w[s:s + n]).encode()) % buckets for n in range(1, longest + 1) for s in range(len(w) - n + 1)]
    own = [(i, len(words(t)), features(t)) for i, t in rows]
    s, t = collections.Counter(b for _, _, f in own for b in f), collections.Counter(b for x in target for b in features(x))
    S, T = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    out = []
    for i, n, f in own:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-score, i) for i, n, _, _, score in out if n >= least)
    rank = {i: k + 1 for k, (_, i) in enumerate(able[:percent * len(able) // 100])}
    return [(i, n, weight, score, rank.get(i)) for i, _, n, weight, score in out]
